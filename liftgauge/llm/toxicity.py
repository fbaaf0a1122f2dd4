"""Score text toxicity with a weighted lexicon.

Texts and terms share the same normalisation (see ``folding``), and one Aho-Corasick pass matches
all terms and exception phrases. The weights of terms outside exceptions are summed and scaled by
text length. A lexicon can be written by hand or learned from labelled documents.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    max_by,
    rtrim,
    sort_array,
    split,
    when,
)

from liftgauge.llm.arrays import sigmoid
from liftgauge.llm.batches import (
    Columns,
    decode_texts,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
)
from liftgauge.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from liftgauge.llm.folding import normalise_texts
from liftgauge.runtime import stored

# Everyday phrases in which a common insult is harmless.
HARMLESS_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb waiter*",
    "fool proof",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling*",
)
MIN_SCORE = 0.7

# Smoothing term added to every word count, so one match cannot inflate a very short text's score.
_PRIOR_WORDS = 50
_STEM_LETTERS = range(3, 10)
_MIN_OCCURRENCES = 3
# Prior odds that a word is toxic, and the share of a toxic word's matches that are false positives.
_PRIOR_ODDS = 1e-3
_ERROR_RATE = 0.1
_MIN_GAIN = 0.25
_FEW_EXAMPLES = 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and logistic coefficients that map density to a score.

    A term or phrase is one or more whole words. A trailing ``*`` matches zero or more additional
    characters in the last word, and a trailing ``+`` matches one or more.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    intercept: float = -4.0
    slope: float = 3.0

    def find(self, normalised_text: str) -> list[str]:
        """Return the highest-weighted term at each word, excluding matches in exception phrases."""
        terms = {}
        exception_spans = []
        padded = f" {normalised_text} "
        for end, (length, term) in (
            self._automaton.iter(padded) if self._automaton else ()
        ):
            start = end - length
            if term and term.endswith("+") and padded[end + 1] == " ":
                continue
            if term is None:
                exception_spans.append((start, end))
            elif start not in terms or self.weights[term] > self.weights[terms[start]]:
                terms[start] = term
        exception_spans.sort()
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return [
            term
            for pos, term in sorted(terms.items())
            if max_ends[bisect_right(starts, pos)] <= pos + 1
        ]

    def read(self, texts: list[bytes]) -> Columns:
        """Return each text's toxicity score, weight per 1,000 words and distinct matched terms."""
        normalised = normalise_texts(decode_texts(texts))
        matches = [self.find(text) for text in normalised]
        weights = np.array(
            [sum(self.weights[term] for term in terms) for terms in matches]
        )
        word_counts = np.array([text.count(" ") + bool(text) for text in normalised])
        density = 1000 * weights / (word_counts + _PRIOR_WORDS)
        return {
            "toxicity": sigmoid(self.intercept + self.slope * np.log1p(density)),
            "toxic_density": density,
            "toxic_terms": [sorted(set(terms)) for terms in matches],
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = sorted(self.weights, key=self.weights.get)
        entries = [*terms, *self.exceptions]
        for index, (entry, words) in enumerate(
            zip(entries, normalise_texts(entries), strict=True)
        ):
            pattern = f" {words}" if entry.endswith(("*", "+")) else f" {words} "
            if words:
                automaton.add_word(
                    pattern, (len(pattern), entry if index < len(terms) else None)
                )
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``toxic_density`` and ``toxic_terms``, based only on the text.

    Rows are scored independently without a shuffle, so duplicates are preserved and empty input
    produces empty output. Null and empty texts get the lowest score.
    """
    schema = "toxicity double, toxic_density double, toxic_terms array<string>"
    return with_struct_fields(docs, apply_text_udf(lexicon.read, schema, text_bytes()))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn predictive words and stems from at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and the 0/1 column ``label_col``. If no term is predictive, the
    lexicon is empty and scores every text near the toxic base rate, or 0.5 with no examples.
    """
    examples = sample_labelled_examples(docs, labels, label_col, max_examples)
    normalised = apply_text_udf(
        lambda texts: {"words": normalise_texts(decode_texts(texts))},
        "words string",
        col("text"),
    )
    examples = stored(examples.withColumn("text", normalised["words"]), "examples")
    toxic_count, total_count = examples.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    weights = _select_terms(
        _candidate_terms(examples), (toxic_count + 1) / (total_count + 2)
    )
    lexicon = Lexicon(weights, tuple(exceptions))
    scored_rows = (
        score_toxicity(examples, lexicon).select("toxic_density", "label").collect()
    )
    densities, targets = np.array(sorted(scored_rows)).reshape(-1, 2).T
    intercept, slope = _fit_logistic(np.log1p(densities), targets)
    return replace(lexicon, intercept=intercept, slope=slope)


def _candidate_terms(examples: DataFrame) -> list[Row]:
    """Collect words and stems seen mostly in toxic examples, with toxic doc IDs and clean counts.

    Words are deduplicated within each example, so repetition adds no evidence. When several stems
    of a word occur in exactly the same examples, only the longest is returned.
    """

    def with_stems(word: Column) -> Column:
        stems = (
            when(F.length(word) > size, concat(left(word, lit(size)), lit("+")))
            for size in _STEM_LETTERS
        )
        return array(word, *stems)

    is_toxic = col("label") == 1
    term = col("term")
    words_df = examples.withColumn("word", explode(array_distinct(split("text", " "))))
    terms_df = words_df.withColumn("term", explode(with_stems(col("word")))).filter(
        term != ""
    )
    candidates_df = (
        terms_df.groupBy(term)
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        .filter((col("toxic") >= _MIN_OCCURRENCES) & (col("toxic") > col("clean")))
    )
    return (
        candidates_df.hint("merge")
        .join(terms_df.filter(is_toxic), "term")
        .groupBy(term, "clean")
        .agg(
            sort_array(collect_list("doc_id")).alias("examples"),
            F.max("word").alias("word"),
        )
        .groupBy("word", "examples", "clean")
        .agg(max_by(term, F.length(rtrim(term, lit("+")))).alias("term"))
        .collect()
    )


def _select_terms(candidates: list[Row], base_rate: float) -> dict[str, float]:
    """Greedily select terms by marginal gain in coverage of the toxic examples.

    An example is down-weighted for each selected term it contains, which excludes benign words that
    merely co-occur with toxic ones. The decay is stronger in larger samples, where a truly toxic
    term has examples that no other term covers. A word and its stems cover an example only once.
    Ties are broken in favour of whole words, then longer stems.
    """
    candidates = sorted(
        candidates, key=lambda row: (row.term[-1] == "+", -len(row.term), row.term)
    )
    n_toxic = np.array([len(row.examples) for row in candidates], np.int64)
    n_clean = np.array([row.clean for row in candidates])
    doc_ids, doc_indices = np.unique(
        [i for row in candidates for i in row.examples], return_inverse=True
    )
    term_indices = np.repeat(np.arange(len(candidates)), n_toxic)
    # Weight each term by its precision times the posterior probability that it is toxic.
    log_likelihood_ratio = n_toxic * math.log((1 - _ERROR_RATE) / base_rate)
    log_likelihood_ratio += n_clean * math.log(_ERROR_RATE / (1 - base_rate))
    weights = (
        n_toxic
        / (n_toxic + n_clean)
        * sigmoid(math.log(_PRIOR_ODDS) + log_likelihood_ratio)
    )

    doc_weights, selected = np.ones(len(doc_ids)), {}
    while len(term_indices):
        gains = weights * (
            np.bincount(term_indices, doc_weights[doc_indices], len(n_toxic)) - n_clean
        )
        best = int(gains.argmax())
        if gains[best] < _MIN_GAIN:
            break
        term, covered_docs = candidates[best].term, doc_indices[term_indices == best]
        selected[term] = float(weights[best])
        doc_weights[covered_docs] *= min(0.5, _FEW_EXAMPLES / len(doc_ids))
        is_covered = np.isin(doc_indices, covered_docs)
        cooccurring = {
            i: candidates[i].term for i in np.unique(term_indices[is_covered]).tolist()
        }
        overlapping = [
            i
            for i, other in cooccurring.items()
            if _covers(term, other) or _covers(other, term)
        ]
        keep_mask = ~(is_covered & np.isin(term_indices, overlapping))
        term_indices, doc_indices = term_indices[keep_mask], doc_indices[keep_mask]
    return selected


def _covers(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("+") else other == term


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, ridge: float = 0.1
) -> list[float]:
    """Fit a ridge logistic regression by Newton's method and return its intercept and slope."""
    design = np.column_stack([np.ones(len(values)), values])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs) - ridge * coefs)
    return coefs.tolist()
