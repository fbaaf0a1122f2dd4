"""Text corpus preprocessing for language model training.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
operators preserve all input rows and columns and append their output columns, replacing any with
the same name. Null text is treated as empty, and texts are never truncated.

=========================  ===================================================================
``toxicity``               scores abusive language with a learned, weighted lexicon
``licenses``               detects licence notices by template alignment
``decontamination``        finds exact and fuzzy matches of benchmark items in documents
``quality_rules``          filters out short, repetitive and statistically anomalous documents
``warc``                   extracts metadata and plain-text records from archived responses
``secret_scan``            detects and redacts keys, tokens and other high-entropy strings
``quality_classifier``     scores quality with boosted trees over text statistics
``packing``                packs tokenised documents into fixed-length training sequences
``substring_dedup``        deduplicates long passages, keeping the first occurrence
``jaccard_join``           clusters near-duplicates by Jaccard similarity of word shingles
``filter_audit``           reports what each filter removes under every filter ordering
``token_counts``           counts tokens with a byte-level BPE tokenizer
``spelling``               maps rare spellings to frequent words at edit distance 1
=========================  ===================================================================
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
