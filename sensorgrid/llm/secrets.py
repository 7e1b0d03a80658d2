"""Detect credentials in text using known patterns and a token randomness model.

Training and scanning use only Spark SQL expressions; no Python runs on the executors.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    initcap,
    inline,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    rtrim,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from sensorgrid.llm.steps import hash_sample, quoted_col, text_or_empty

SAMPLE_DOCS = 2000

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Characters are encoded as ASCII codes, with a space as the start-of-token marker.
_N_CODES = 128
_SMOOTHING = 0.5


@dataclass(frozen=True)
class _SecretPattern:
    """A secret type: a capture `group` that ends a `regex` match and is at least `min_length`."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


# A too-short assignment must still consume its text, so its length is checked outside the regex.
KNOWN_PATTERNS = (
    _SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    _SecretPattern("access", "AKIA[A-Z0-9]{14,}", min_length=18),
    _SecretPattern("hex", "[0-9a-f]{16,}", min_length=16),
)
RANDOM_KIND = "random"
_RANDOM_TOKEN_PATTERN = _SecretPattern(
    RANDOM_KIND, "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}", min_length=16
)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func`, evaluating `value` once; Spark does not reuse subexpressions in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def _char_bigram_ids(token: Column) -> Column:
    """Encode each character of a non-empty ASCII token and its predecessor as one bigram id."""
    codes = transform(split(token, ""), lambda character: F.ascii(character))
    return _let(
        codes,
        lambda codes: transform(
            codes,
            lambda code, i: coalesce(get(codes, i - 1), lit(32)) * _N_CODES + code,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Two first-order character Markov models: random strings and ordinary identifiers.

    A token is random if its log-likelihood ratio is at least `threshold` nats per character.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 0.5

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both models from the character bigram counts of `token`, grouped by `is_random`.

        Samples with a null, an empty token or a character outside base64 and `_-` are ignored.
        With no samples, the models are identical and no token is classified as random.
        """
        valid_samples = samples.where(col("token").rlike(r"\A[A-Za-z0-9+/_-]+\z"))
        bigrams = valid_samples.select(
            "is_random", explode(_char_bigram_ids(col("token"))).alias("step")
        )
        count_rows = bigrams.groupBy("is_random", "step").count().collect()
        counts = {
            (is_random, bigram_id): count for is_random, bigram_id, count in count_rows
        }
        log_ratios = [0.0] * _N_CODES**2
        for prev_char in " " + _ALPHABET:
            bigram_ids = [
                ord(prev_char) * _N_CODES + ord(character) for character in _ALPHABET
            ]
            for is_random, sign in ((True, 1), (False, -1)):
                weights = [
                    counts.get((is_random, bigram_id), 0) + _SMOOTHING
                    for bigram_id in bigram_ids
                ]
                for bigram_id, weight in zip(bigram_ids, weights):
                    log_ratios[bigram_id] += sign * math.log(weight / sum(weights))
        return cls(tuple(log_ratios))

    def log_ratio(self, token: Column) -> Column:
        """Return a non-empty token's per-character log-likelihood ratio of random to ordinary."""
        # Spark constant-folds this; an array of this many literals would bloat every query plan.
        ratios_csv = lit(",".join(f"{ratio:.4g}" for ratio in self.log_ratios))
        lookup = split(ratios_csv, ",").cast("array<double>")
        total = aggregate(
            _char_bigram_ids(token), lit(0.0), lambda acc, i: acc + lookup[i]
        )
        return total / length(token)


def build_labelled_samples(
    docs: DataFrame, max_docs: int = SAMPLE_DOCS, text_col: str = "text"
) -> DataFrame:
    """Generate training samples (`token`, `is_random`) from an unlabelled corpus.

    Ordinary samples are words from at most `max_docs` texts, sampled by hash, and identifiers built
    from adjacent words in common naming styles. Random samples are digests of those words, encoded
    in the alphabets commonly used for keys.
    """
    sample = hash_sample(
        docs.select(text_or_empty(text_col).alias("text")), "text", max_docs
    )
    words = regexp_extract_all(
        "text", lit(r"(?<![\p{L}\d])[A-Za-z][a-z]+(?![\p{L}\d])"), 0
    )
    pairs = _let(
        words,
        lambda words: transform(
            words,
            lambda word, i: struct(word.alias("one"), get(words, i + 1).alias("other")),
        ),
    )
    repartitioned = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    first = col("one")
    second = col("other")
    seed = xxhash64("one", "other")
    ordinary_styles = [
        first,
        concat_ws("", first, initcap(second)),
        concat_ws("_", first, second),
        concat_ws("-", first, second),
        concat_ws("/", first, second),
        upper(concat_ws("_", first, second)),
        concat_ws("", first, second, pmod(seed, lit(97))),
        concat_ws("_", first, pmod(seed, lit(2099)), second),
        concat_ws("-", first, pmod(seed, lit(2099)), second),
    ]
    digest = sha1(concat_ws(" ", first, second))
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    alnum = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    random_styles = [
        digest,
        upper(digest),
        base64,
        url_safe,
        alnum,
        upper(alnum),
        lower(alnum),
    ]
    labelled = [
        struct(
            array(*styles)[pmod(seed, lit(len(styles)))].alias("token"),
            lit(is_random).alias("is_random"),
        )
        for styles, is_random in ((ordinary_styles, False), (random_styles, True))
    ]
    return repartitioned.select(inline(pairs)).select(inline(array(*labelled)))


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums by stride doubling to avoid quadratic time on many matches."""
    n_steps = ceil(log2(size(values) + 1)).cast("int")
    strides = transform(
        sequence(lit(0), n_steps), lambda step: F.pow(2, step).cast("int")
    )
    return aggregate(
        strides,
        values,
        lambda sums, stride: transform(
            sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0))
        ),
    )


def _find_matches(
    text: Column, pattern: _SecretPattern, rank: int, whole_matches: bool = False
) -> Column:
    """Return a pattern's matches as an array of (`start`, `rank`, `end`, `kind`, `value`)."""
    regex = lit(pattern.regex)

    def build_span(end: Column, value: Column) -> Column:
        fields = {"start": end - length(value), "rank": lit(rank), "end": end}
        fields |= {"kind": lit(pattern.kind), "value": value}
        return struct(*(field.alias(name) for name, field in fields.items()))

    def expand_to_match(span: Column, match: Column) -> Column:
        return span.withField("start", span["end"] - length(match))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = (
            regexp_extract_all(text, regex, pattern.group) if pattern.group else matches
        )
        spans = zip_with(_let(end_deltas, _prefix_sums), values, build_span)
        if whole_matches and pattern.group:
            spans = zip_with(spans, matches, expand_to_match)
        return when(size(matches) > 0, spans).otherwise(array())

    candidates = _let(regexp_extract_all(text, regex, 0), locate_matches)
    return F.filter(
        candidates, lambda span: length(span["value"]) >= pattern.min_length
    )


def secret_spans(
    text: Column, model: RandomnessModel, *, whole_matches: bool = False
) -> Column:
    """Return a text's secrets as an array of (`kind`, `start`, `end`), by start and pattern order.

    Positions are zero-based code point offsets with exclusive ends. All `KNOWN_PATTERNS` matches
    are kept, even where kinds overlap. Tokens of at least 16 characters that the model classifies
    as random are added as `RANDOM_KIND`, unless a known match ends at the same position. Null text
    has no secrets.

    An assignment's span covers its value, or starts at its keyword if `whole_matches` is set.
    """
    text = coalesce(text, lit(""))
    known_spans = concat(
        *(
            _find_matches(text, pattern, rank, whole_matches)
            for rank, pattern in enumerate(KNOWN_PATTERNS)
        )
    )
    random_spans = F.filter(
        _find_matches(text, _RANDOM_TOKEN_PATTERN, len(KNOWN_PATTERNS)),
        lambda token: model.log_ratio(token["value"]) >= model.threshold,
    )

    def select_fields(spans: Column, *names: str) -> Column:
        return transform(spans, lambda span: struct(*(span[n].alias(n) for n in names)))

    def drop_redundant_random_spans(by_end: Column) -> Column:
        return F.filter(
            by_end,
            lambda span, i: (span["kind"] != RANDOM_KIND)
            | ~span["end"].eqNullSafe(get(by_end, i - 1)["end"]),
        )

    by_end = sort_array(
        select_fields(concat(known_spans, random_spans), "end", "rank", "start", "kind")
    )
    by_start = sort_array(
        select_fields(
            _let(by_end, drop_redundant_random_spans), "start", "rank", "end", "kind"
        )
    )
    return select_fields(by_start, "kind", "start", "end")


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add each row's `secret_spans` as `secrets`, replacing any existing column of that name.

    Rows are scanned independently without a shuffle, so duplicate rows and nulls in other columns
    pass through. Texts are never truncated, and empty input returns no rows.
    """
    spans = secret_spans(quoted_col(text_col), model, whole_matches=whole_matches)
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    mark: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with a single `mark`.

    Null texts, texts without secrets and all other columns are left unchanged.
    """
    text = quoted_col(text_col)

    def to_boundaries(spans: Column) -> Column:
        def build_boundary(position: Column, delta: int) -> Column:
            return struct(position.alias("place"), lit(delta).alias("closes"))

        pairs = transform(
            spans,
            lambda s: array(
                build_boundary(s["start"], -1), build_boundary(s["end"], 1)
            ),
        )
        return sort_array(flatten(pairs))

    def mask_spans(boundaries: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def get_gap_text(balance: Column, i: Column) -> Column:
            end = coalesce(get(boundaries, i + 1)["place"], size(characters))
            return when(balance == 0, slice_text(boundaries[i]["place"], end))

        gaps = transform(_prefix_sums(boundaries["closes"]), get_gap_text)
        return concat_ws(mark, slice_text(lit(0), boundaries[0]["place"]), gaps)

    def redact(boundaries: Column) -> Column:
        # Split into characters once: each `substring` would recount code points from the start.
        masked = _let(
            split(text, ""), lambda characters: mask_spans(boundaries, characters)
        )
        return when(size(boundaries) > 0, masked).otherwise(text)

    return docs.withColumn(
        text_col, _let(to_boundaries(secret_spans(text, model)), redact)
    )
