"""Secret detection and masking using regex rules and a randomness model.

Three patterns match assignments, access keys and hexadecimal strings. Other long runs of key-like
characters are scored by two character-level Markov models, one for random strings and one for
ordinary identifiers. A span that is much more likely under the random model is flagged as a secret,
even if it is only part of a run, such as a key inside a path or after a long name.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    elt,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sha1,
    split,
    stack,
    translate,
    unhex,
    upper,
    xxhash64,
)

from liftgauge.llm.arrays import lengths_to_offsets, ranges, find_true_runs
from liftgauge.llm.batches import (
    Columns,
    decode_texts,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
)
from liftgauge.llm.examples import sample_texts
from liftgauge.llm.words import Joined
from liftgauge.sources.tables import create_small_df

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"
KINDS = (*RULES, RANDOM)
MASK = "[SECRET]"
MAX_SAMPLE_DOCUMENTS = 200

# Common source code words, so the model learns identifier patterns whatever the corpus language.
PROGRAMMING_WORDS = """
abstract access account add adapter application array async backup base buffer build cache callback
change check child class client column config connection content context controller count create
current customer data database date default delete description display document download element
error event exception execute export factory field file filter find format from function get global
group handler header http image import index input instance internal item java json key layout
length library link list load lock log main manager map max message method model module name network
new next node number object option order output package page parse path policy pool project property
proxy public query queue read record remove request resource response result row schema search
server service session set size source start status stream string sync system table task test thread
time to type update url user util valid value version view window with work write xml year zone
"""

_ALPHABET = "\n" + string.ascii_letters + string.digits + "+/_=-"
_KEY_CHARACTER = "[A-Za-z0-9+/_=-]"
_WORD = "(?<![A-Za-z])[A-Za-z]{1,30}+(?![A-Za-z])"
_ANY_PATTERN = "|".join(pattern for pattern, _ in RULES.values())
# Lookup table from byte to alphabet index. Index 0 represents any non-key character.
_SYMBOLS = np.array(
    [max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)], np.uint8
)
# Regex group indices: the full match, and the secret value without the name it is assigned to.
_WHOLE_MATCH, _SECRET = 0, 1
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
# Weight of the uniform distribution mixed into each model, so one unseen bigram cannot dominate.
_SMOOTHING = 0.1
_SAMPLE_PARTITIONS = 8


@dataclass(frozen=True)
class RandomnessModel:
    """Character bigram model that distinguishes random strings from ordinary identifiers.

    ``log_ratios[a, b]`` is the log-likelihood ratio (random vs. ordinary) of ``b`` following ``a``.

    A secret needs at least ``min_length`` characters, a mean ratio above ``min_ratio``, and a
    segment whose ratios sum to at least ``min_evidence``. Ratios are in nats. The whole run of
    key-like characters is reported if it qualifies; otherwise the segment is reported, extended
    over adjacent letters and digits.
    """

    log_ratios: np.ndarray
    min_length: int = 12
    min_evidence: float = 9.0
    min_ratio: float = 0.2

    def mean_ratios(self, strings: Sequence[str]) -> np.ndarray:
        """Return the mean per-character log-likelihood ratio of each key-like string."""
        joined = Joined.of_bytes([text.encode() for text in strings])
        symbols = _SYMBOLS.take(joined.values)
        ratios = np.where(symbols > 0, self.log_ratios[np.roll(symbols, 1), symbols], 0)
        return np.add.reduceat(ratios, joined.offsets[:-1]) / (
            np.diff(joined.offsets) - 1
        )

    def random_strings(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_index, start_byte, end_byte)`` for each detected secret, in order."""
        joined = Joined.of_bytes(texts)
        symbols = _SYMBOLS.take(joined.values)
        starts, ends = find_true_runs(symbols > 0)
        is_long = ends - starts >= self.min_length
        starts, lengths = starts[is_long], (ends - starts)[is_long]
        positions = ranges(starts, lengths)
        bounds = lengths_to_offsets(lengths)
        ratios = self.log_ratios[symbols[positions - 1], symbols[positions]]
        # Prefilter: nearly all long words miss the threshold even counting only positive ratios.
        is_candidate = (
            np.add.reduceat(np.maximum(ratios, 0), bounds[:-1]) >= self.min_evidence
        )
        for i in np.flatnonzero(is_candidate).tolist():
            text_index = joined.offsets.searchsorted(starts[i], side="right") - 1
            offset = starts[i] - joined.offsets[text_index]
            run_slice = slice(bounds[i], bounds[i + 1])
            for start, end in self._secrets_in(
                joined.values[positions[run_slice]].tobytes(), ratios[run_slice]
            ):
                yield text_index, offset + start, offset + end

    def _secrets_in(self, run: bytes, ratios: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` offsets of secrets within a run of key-like characters.

        A candidate segment extends from a low point of the cumulative ratio sum to its peak before
        a significant drop.
        """
        is_flagged = np.zeros(len(run), bool)
        segment_start = 0
        segment_end = 0
        total = 0.0
        peak = 0.0
        for position, ratio in enumerate([*ratios.tolist(), -np.inf], start=1):
            total += ratio
            if total > peak:
                segment_end, peak = position, total
            elif total <= max(peak - self.min_evidence, 0):
                is_flagged[segment_start:segment_end] = peak >= self.min_evidence
                segment_start = position
                segment_end = position
                total = 0.0
                peak = 0.0
        if is_flagged.any() and ratios.mean() > self.min_ratio:
            is_flagged[:] = True
        for word in re.finditer(rb"[A-Za-z0-9]+", run):
            is_flagged[word.start() : word.end()] = is_flagged[
                word.start() : word.end()
            ].any()
        for start, end in zip(*find_true_runs(is_flagged), strict=True):
            is_random = (
                end - start >= self.min_length
                and ratios[start:end].mean() > self.min_ratio
            )
            if is_random and run[start:end].strip(b"+/_=-"):
                yield start, end


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then by the order of ``KINDS``. A rule's span covers its full match,
    so an assignment starts at its name. Matches from different rules may overlap, and the model
    adds random strings that the rules do not fully cover. Rows are scanned independently without a
    shuffle, so duplicates are preserved and empty input produces empty output. Null and empty texts
    get an empty array.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(partial(_scan, model), f"secrets {_SPANS_SCHEMA}", text_bytes()),
    )


def mask_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = MASK
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``mask``.

    For assignments, only the value is masked. Texts without secrets are unchanged.
    """

    def mask_batch(texts: list[bytes]) -> Columns:
        results = zip(
            decode_texts(texts), _scan(model, texts, _SECRET)["secrets"], strict=True
        )
        return {
            "text": [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in results
            ]
        }

    masked = apply_text_udf(mask_batch, "text string", text_bytes())["text"]
    return docs.withColumn("text", coalesce(masked, "text"))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from character bigram counts of ``sample`` strings labelled by ``is_random``.

    Rows with a null in either column are ignored. With no samples, the model flags nothing.
    """
    runs = explode(regexp_extract_all("sample", lit(_KEY_CHARACTER + "+"), 0))
    bigrams = regexp_extract_all(
        concat(lit(_ALPHABET[0]), "run"), lit("(?s)(?=(..))"), 1
    )
    bigram_counts = (
        samples.filter(col("is_random").isNotNull())
        .select(col("is_random").cast("int"), runs.alias("run"))
        .select("is_random", explode(bigrams).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    counts = np.full((2, len(_ALPHABET), len(_ALPHABET)), 1e-3)
    for is_random, (first, second), count in bigram_counts.collect():
        counts[is_random, _ALPHABET.index(first), _ALPHABET.index(second)] += count
    probs = counts / counts.sum(axis=2, keepdims=True)
    ordinary_log_probs, random_log_probs = np.log(
        (1 - _SMOOTHING) * probs + _SMOOTHING / len(_ALPHABET)
    )
    return RandomnessModel(random_log_probs - ordinary_log_probs)


def labelled_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic samples for ``fit_randomness_model`` when no hand-labelled data exists.

    Negative samples are identifiers in common naming styles, built from ``PROGRAMMING_WORDS`` and
    words from up to ``max_documents`` documents. Positive samples are hash digests derived from the
    same words, in common key encodings.
    """
    seed_text = create_small_df(
        docs.sparkSession, [(PROGRAMMING_WORDS.encode() * 10,)], "text binary"
    )
    texts = sample_texts(docs, docs.select("doc_id"), max_documents).select("text")
    words = regexp_extract_all(col("text").cast("string"), lit(_WORD), 0)

    def sample_index(salt: int, count: int) -> Column:
        return pmod(F.hash("seed", lit(salt)), lit(count)) + 1

    def sample_word(salt: int) -> Column:
        vocabulary = PROGRAMMING_WORDS.split()
        return element_at(
            split(lit(" ".join(vocabulary)), " "), sample_index(salt, len(vocabulary))
        )

    seeded = (
        texts.union(seed_text)
        .select(posexplode(words).alias("place", "word"))
        .withColumn("seed", xxhash64("place", lower("word")))
        .repartition(_SAMPLE_PARTITIONS)
        .select(
            "seed", array(sample_word(0), lower("word"), sample_word(1)).alias("parts")
        )
    )
    parts = col("parts")
    number = pmod("seed", lit(3000)).cast("string")
    identifiers = (
        array_join(parts, ""),
        array_join(parts, "_"),
        upper(array_join(parts, "_")),
        concat_ws("-", parts, number),
        concat_ws("/", number, parts),
        replace(initcap(array_join(parts, " ")), lit(" ")),
    )
    digest = sha1(col("seed").cast("string"))
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    keys = (
        digest,
        base64,
        translate(base64, "+/=", "-_"),
        base62,
        upper(base62),
        lower(base62),
    )
    identifier = elt(sample_index(2, len(identifiers)), *identifiers)
    samples = stack(
        lit(2),
        identifier,
        lit(False),
        elt(sample_index(3, len(keys)), *keys),
        lit(True),
    )
    return seeded.select(samples.alias("sample", "is_random"))


def _scan(
    model: RandomnessModel, texts: list[bytes], group: int = _WHOLE_MATCH
) -> Columns:
    # Most texts match no rule, so prefilter with a single linear-time pass over the bytes.
    has_rule_match = pc.match_substring_regex(
        pa.array(texts, pa.binary()), _ANY_PATTERN
    ).to_pylist()
    random_spans = [[] for _ in texts]
    for text_index, *span in model.random_strings(texts):
        random_spans[text_index].append(span)
    results = zip(texts, has_rule_match, random_spans, strict=True)
    return {
        "secrets": [
            _find_spans(text, spans, group) if matched or spans else []
            for text, matched, spans in results
        ]
    }


def _find_spans(
    data: bytes, random_spans: list[list[int]], group: int
) -> list[tuple[str, int, int]]:
    text = data.decode(errors="replace")
    spans, is_covered = [], np.zeros(len(text), bool)
    for kind, match in _find_rule_matches(text):
        spans.append((kind, *match.span(group)))
        is_covered[match.start() : match.end()] = True
    byte_offset, end = 0, 0
    for start_byte, end_byte in random_spans:
        start = end + len(data[byte_offset:start_byte].decode(errors="replace"))
        byte_offset = end_byte
        end = start + end_byte - start_byte
        if not is_covered[start:end].all():
            spans.append((RANDOM, start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, match


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, offset = [], 0
    for _, start, end in spans:
        if start > offset or not parts:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
