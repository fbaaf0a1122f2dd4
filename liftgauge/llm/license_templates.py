"""Text templates for common licences and their short notices, keyed by SPDX identifier.

Square brackets mark the phrases that are required for a template to match.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_MIT_DISCLAIMER = """
The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, [provided that the above copyright notice] and this permission notice appear in
all copies.
"""
_ISC_DISCLAIMER = """
The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the
author be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
or other tortious action, arising out of or in connection with the use or performance of this
software.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to [endorse
or promote] products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage.
"""
_APACHE = """
Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MPL = """
This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE = (
    "This is [free and unencumbered software] released into the [public domain]."
)
_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the [{name}] as
published by the Free Software Foundation, either [version {version}] of the License
"""
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = {
    "MIT": (_MIT, _MIT + _MIT_DISCLAIMER, "[MIT License]"),
    "ISC": (_ISC, _ISC + _ISC_DISCLAIMER, "[ISC License]"),
    "BSD-2-Clause": (_BSD, _BSD + _BSD_DISCLAIMER, "[BSD 2-Clause]"),
    "BSD-3-Clause": (
        _BSD + _BSD_THIRD_CLAUSE,
        _BSD + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
        "[BSD 3-Clause]",
    ),
    "Apache-2.0": (_APACHE, "[Apache License], Version [2.0]"),
    "MPL-2.0": (_MPL, "[Mozilla Public License] Version [2.0]"),
    "Unlicense": (_UNLICENSE,),
    "CC0-1.0": ("[CC0 1.0]",),
    **{
        spdx_id: (
            _GNU.format(name=name, version=version),
            f"[{name}], [version {version}]",
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-4.0": (
            f"[Creative Commons {name} 4.0]",
            f"[CC {abbreviation} 4.0]",
        )
        for abbreviation, name in _CREATIVE_COMMONS.items()
    },
    "LicenseRef-all-rights-reserved": ("[All rights reserved]",),
}
