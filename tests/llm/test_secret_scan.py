"""Test secret scanning and masking. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from liftgauge.llm import queries
from liftgauge.llm.secret_scan import (
    fit_randomness_model,
    labelled_samples,
    mask_secrets,
    scan_secrets,
)
from liftgauge.sources.tables import read_table, create_small_df
from tests.helpers import data_dir, rows, store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_extra_columns,
    documents,
    create_docs_df,
    prose,
)

SAMPLE_SCHEMA = "sample string, is_random boolean"
RANDOM_KEY = "q7Zx0LpW9vKc2RtY5mHb8NfJ3gDs"


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        labelled_samples(documents(spark, map(prose, range(40))))
    )


def reference_spans(text):
    assign_regex = "(password|passwd|secret|token|api_?key)"
    assign_regex += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (assign_regex, re.I | re.A, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 0, 18),
        ("[0-9a-f]+", 0, 0, 16),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    )
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    ]


def test_query_matches_reference_regexes(spark, tmp_path):
    parts = [
        "PassWord",
        "api_key",
        "token",
        "to\N{KELVIN SIGN}en",
        " ",
        "=",
        ":",
        '"',
        "'",
        "😀",
        "\n",
    ]
    parts += ["AKIA", "ABCDEF1", "0123abcd", "ef", "x", ".", "token=", "\t"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)] + EDGE_CASE_TEXTS
    texts += [
        "token=token=abcde",
        "token=x secret:0123456789abcdef",
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
    ]
    texts += [prose(1, 150_000) + " passwd='correct.horse'", "f" * 300_000]
    texts += [row.text for row in read_table(spark, data_dir(), "documents").collect()]
    result = collect_by_id(
        queries.secret_spans(
            spark, store(tmp_path, {"documents": documents(spark, texts)})
        )
    )
    for doc_id, text in enumerate(texts):
        spans, row = reference_spans(text), result[doc_id]
        kinds = [span.split(":")[0] for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            *map(kinds.count, ("assign", "access", "hex"))
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans


def test_assignment_span_starts_at_name_and_mask_starts_at_value(spark, model):
    # These credentials are fake. In the last one, the hex match overlaps the key name.
    texts = [
        "😀 Api_Key = 'correct.horse'",
        f"token:{'0f' * 8}",
        f"{'0' * 15}apikey={'x' * 12}",
    ]
    docs = documents(spark, texts)
    assert [
        row.secrets for row in scan_secrets(docs, model).orderBy("doc_id").collect()
    ] == [
        [("assign", 2, 26)],
        [("assign", 0, 22), ("hex", 6, 22)],
        [("hex", 0, 16), ("assign", 15, 34)],
    ]
    assert [
        row.text for row in mask_secrets(docs, model).orderBy("doc_id").collect()
    ] == [
        "😀 Api_Key = '[SECRET]'",
        "token:[SECRET]",
        "[SECRET]pikey=[SECRET]",
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_unseen_random_strings_are_classified_as_random(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(500)]
    assert np.mean(model.mean_ratios(keys) > model.min_ratio) > 0.97


def test_unseen_identifiers_are_not_classified_as_random(model):
    names = [
        "AbstractSingletonProxyFactoryBean",
        "maximum_number_of_retries",
        "SPARK_WORKER_MEMORY_LIMIT",
        "internationalization",
        "quarterly-revenue-2024-draft",
        "src/main/resources/templates",
        "getElementsByClassName",
        "Donaudampfschifffahrtsgesellschaft",
        "convertUtf8ToBase64String",
    ]
    scored_names = zip(names, model.mean_ratios(names), strict=True)
    assert [name for name, ratio in scored_names if ratio > model.min_ratio] == []
    assert (
        list(
            model.random_strings(
                [name.encode() for name in [*names, prose(77, 50_000)]]
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("setting", "length", "share"),
    [
        ("DATABASE_CONNECTION_STRING_CREDENTIAL={}", 24, 0.98),
        (
            "é https://example.com/services/notification/{}/latest_document_version",
            24,
            0.98,
        ),
        ("it is {} now", 12, 0.85),
    ],
)
def test_embedded_and_short_keys_are_fully_masked(spark, model, setting, length, share):
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
    scanned = scan_secrets(documents(spark, map(setting.format, keys)), model).collect()
    start = setting.index("{}")
    is_covered = [
        any(span.start <= start and span.end >= start + length for span in row.secrets)
        for row in scanned
    ]
    assert np.mean(is_covered) > share


def test_string_is_flagged_iff_mean_ratio_and_max_subarray_pass_thresholds(model):
    rng = random.Random(2)
    parts = ["the", "tion", "er", "Q", "7", "z", "X"]
    runs = ["".join(rng.choices(parts, k=14)) for _ in range(300)]
    expected = []
    for index, run in enumerate(runs):
        prefix_sums = [
            0,
            *(
                model.mean_ratios([run[:end]])[0] * end
                for end in range(1, len(run) + 1)
            ),
        ]
        evidence = max(
            end_sum - start_sum for start_sum, end_sum in combinations(prefix_sums, 2)
        )
        if evidence >= model.min_evidence and prefix_sums[-1] > model.min_ratio * len(
            run
        ):
            expected.append((index, 0, len(run)))
    assert 30 < len(expected) < 270
    assert list(model.random_strings([run.encode() for run in runs])) == expected


def test_model_learns_from_sample_labels(spark):
    samples = [("ab" * 200_000, True), ("cd" * 20, False), (None, True), ("cd é", None)]
    fitted = fit_randomness_model(create_small_df(spark, samples, SAMPLE_SCHEMA))
    assert np.sign(fitted.mean_ratios(["abab", "cdcd"])).tolist() == [1, -1]
    assert not fit_randomness_model(
        create_small_df(spark, [], SAMPLE_SCHEMA)
    ).log_ratios.any()


def test_model_detects_spans_missed_by_regexes(spark, model):
    docs = with_extra_columns(
        create_docs_df(spark, [(None, f"é {RANDOM_KEY} {'=' * 40} {'0f' * 16}")] * 2),
        "secrets",
    )
    spans = [("random", 2, 30), ("hex", 72, 104)]
    scanned = scan_secrets(docs, model).collect()
    assert [(row.key, row.secrets) for row in scanned] == [("mine", spans)] * 2


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [f'token = "{"0f" * 20}" and {RANDOM_KEY}', prose(2), *EDGE_CASE_TEXTS]
    docs = with_extra_columns(documents(spark, texts))
    masked = mask_secrets(docs, model)
    assert masked.columns == docs.columns
    expected = ['token = "[SECRET]" and [SECRET]', *texts[1:]]
    assert sorted(rows(masked.select("doc_id", "text"))) == list(enumerate(expected))


def test_empty_input_returns_no_rows_and_usable_model(spark):
    fitted = fit_randomness_model(labelled_samples(documents(spark, [])))
    assert fitted.mean_ratios([RANDOM_KEY])[0] > fitted.min_ratio
    assert scan_secrets(documents(spark, []), fitted).collect() == []
