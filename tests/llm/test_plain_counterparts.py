"""Test vectorised and pruned searches against brute-force reference implementations.

The insults and licence notices are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pytest

from liftgauge.llm.boosting import GradientBoostingTrainer
from liftgauge.llm.folding import HOMOGLYPHS, LEETSPEAK_SUBSTITUTIONS
from liftgauge.llm.license_templates import TEMPLATES
from liftgauge.llm.licenses import MIN_COVERAGE, scan_licenses
from liftgauge.llm.packing_plan import find_exact_fills, plan_layouts, solve_repeats
from liftgauge.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpora import collect_by_id, documents, apply_random_edits, prose

WEIGHTS = {
    "idiot": 1.0,
    "trash": 0.5,
    "stupid*": 0.8,
    "stupid": 0.3,
    "shut up": 0.4,
    "scum+": 0.9,
}
EXCEPTIONS = ["trash can", "idiot proof", "the trash"]


def reference_tokenize(text):
    for letter, glyphs in HOMOGLYPHS.items():
        text = re.sub(f"[{glyphs}]", letter, text)
    text = text.lower().replace("\N{ZERO WIDTH SPACE}", "")

    def decode_leetspeak(match):
        before = text[: match.start()][-1:].isalpha()
        after = text[match.end() :][:1].isalpha()
        should_replace = {"$": after, "@": before and after, "!": before and after}
        return "".join(
            (
                LEETSPEAK_SUBSTITUTIONS[char]
                if should_replace.get(char, before or after)
                else char
            )
            for char in match[0]
        )

    return re.findall("[a-z0-9]+", re.sub("[0-9@$!]+", decode_leetspeak, text))


def plain_toxicity(text):
    words = reference_tokenize(text)

    def matches_at(entry, position):
        pattern = entry.replace("*", r"\w*").replace("+", r"\w+")
        return re.fullmatch(
            pattern, " ".join(words[position : position + len(entry.split())])
        )

    exempt_positions = {
        position + offset
        for phrase, position in product(EXCEPTIONS, range(len(words)))
        if matches_at(phrase, position)
        for offset in range(len(phrase.split()))
    }
    weight = sum(
        max(
            (WEIGHTS[term] for term in WEIGHTS if matches_at(term, position)), default=0
        )
        for position in set(range(len(words))) - exempt_positions
    )
    return 1 / (1 + math.exp(4 - math.log(1 + 1000 * weight / (len(words) + 50))))


def test_toxicity_matches_brute_force(spark):
    parts = [
        "idiot",
        "1d10t",
        "ID!OT",
        "idi\N{CYRILLIC SMALL LETTER O}t",
        "id\N{ZERO WIDTH SPACE}iot",
        "trash",
        "tr@5h",
        "can",
        "proof",
        "the",
        "$tupid",
        "stup1der",
        "shut",
        "up",
        "scum",
        "bag",
        "2024",
        "!",
        "@",
    ]
    rng = random.Random(1)
    separators = [" ", " ", " ", ", ", "-", "\n", ""]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(i % 30))
        for i in range(600)
    ]
    lexicon = Lexicon(WEIGHTS, EXCEPTIONS, intercept=-4, slope=1)
    scored = collect_by_id(score_toxicity(documents(spark, texts), lexicon))
    scores = [scored[doc_id].toxicity for doc_id in range(len(texts))]
    assert scores == pytest.approx(list(map(plain_toxicity, texts)), rel=1e-9)


def lcs_coverage(text, template):
    """Return the fraction of template words in the longest common subsequence with the text."""
    text, template = (re.findall(r"[^\W_]+", raw.lower()) for raw in (text, template))
    row = [0] * (len(text) + 1)
    for word in template:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1 if word == text_word else max(prev_row[i + 1], row[-1])
            )
    return row[-1] / len(template)


def test_license_coverage_is_tight_lower_bound_on_lcs_coverage(spark):
    license_texts = {
        name: re.sub(r"[\[\]]", "", TEMPLATES[name][0])
        for name in ("MIT", "ISC", "Apache-2.0")
    }
    texts = [
        f"{prose(seed, 20)} {apply_random_edits(template, seed % 40, seed)} {prose(-seed, 20)}"
        for template, seed in product(license_texts.values(), range(80))
    ]
    templates = {name: [template] for name, template in license_texts.items()}
    scanned = collect_by_id(scan_licenses(documents(spark, texts), templates))
    coverage_gaps = []
    for (doc_id, text), (name, template) in product(
        enumerate(texts), license_texts.items()
    ):
        coverages = [
            match.coverage
            for match in scanned[doc_id].licenses
            if match.license == name
        ]
        best_coverage = lcs_coverage(text, template)
        assert coverages or best_coverage < MIN_COVERAGE + 0.05
        coverage_gaps += [best_coverage - coverage for coverage in coverages]
    assert 100 < len(coverage_gaps) < len(texts)
    assert (
        min(coverage_gaps) == np.median(coverage_gaps) == 0
        and max(coverage_gaps) < 0.05
    )


def fit_reference_tree(samples, residuals, hessians, depth):
    """Fit a tree by trying every feature threshold and return each sample's Newton step."""

    def leaf_score(mask):
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    split_masks = [
        column <= value for column in samples.T for value in np.unique(column)
    ]
    left = max(split_masks, key=lambda mask: leaf_score(mask) + leaf_score(~mask))
    steps = np.full(len(samples), residuals.sum() / (hessians.sum() + 1))
    if depth and leaf_score(left) + leaf_score(~left) > leaf_score(slice(None)) + 1e-9:
        for mask in (left, ~left):
            steps[mask] = fit_reference_tree(
                samples[mask], residuals[mask], hessians[mask], depth - 1
            )
    return steps


@pytest.mark.parametrize("seed", range(3))
def test_histogram_trees_match_exact_greedy_trees(seed):
    rng = np.random.default_rng(seed)
    samples = rng.integers(20, size=(800, 4)).astype(float)
    labels = (
        samples[:, 0] * samples[:, 1] + rng.normal(0, 40, 800) > 12 * samples[:, 2]
    ).astype(int)
    margins = np.full(800, math.log((labels.sum() + 1) / (801 - labels.sum())))
    for _ in range(6):
        probs = 1 / (1 + np.exp(-margins))
        margins += 0.2 * fit_reference_tree(
            samples, labels - probs, probs * (1 - probs), depth=3
        )
    forest = GradientBoostingTrainer(trees=6, depth=3, learning_rate=0.2, ridge=1).fit(
        samples, labels
    )
    assert forest.predict(samples) == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize("seed", range(12))
def test_solve_repeats_error_matches_exhaustive_subset_search(seed):
    window = 5 + seed % 4
    histogram = np.append(0, np.random.default_rng(seed).integers(1, 10_000, window))
    fills = find_exact_fills(histogram)
    triples = combinations_with_replacement(range(window, -1, -1), 3)
    assert set(map(tuple, fills.tolist())) == {
        triple for triple in triples if sum(triple) == window
    }

    packing_matrix = np.array(
        [np.bincount(fill, minlength=window + 1)[1:] for fill in fills]
    ).T
    errors = []
    for subset_size in range(1, window + 1):
        for subset in combinations(range(len(fills)), subset_size):
            repeats = np.linalg.lstsq(packing_matrix[:, subset], histogram[1:])[0]
            if repeats.min() >= 0:
                errors.append(
                    np.linalg.norm(packing_matrix[:, subset] @ repeats - histogram[1:])
                )
    error = np.linalg.norm(
        packing_matrix @ solve_repeats(fills, histogram) - histogram[1:]
    )
    assert error == pytest.approx(min(errors), abs=0.5)


@cache
def fewest_sequences(lengths, room, window):
    """Return the minimum number of additional sequences needed over all piece orderings."""
    counts = []
    for length in set(lengths):
        index = lengths.index(length)
        overflows = length > room
        rest = lengths[:index] + lengths[index + 1 :]
        counts.append(
            overflows
            + fewest_sequences(rest, (window if overflows else room) - length, window)
        )
    return min(counts, default=0)


def test_small_plans_are_within_one_sequence_of_optimal():
    rng, excess = random.Random(1), Counter()
    for _ in range(200):
        lengths = tuple(sorted(rng.choices(range(1, 13), k=12)))
        layouts = plan_layouts(np.bincount(lengths, minlength=13))
        excess[
            sum(layout.repeats for layout in layouts) - fewest_sequences(lengths, 0, 12)
        ] += 1
    assert excess.keys() <= {0, 1} and excess[0] >= 180
