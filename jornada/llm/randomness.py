"""Detect random tokens by the likelihood ratio of two character-level Markov chains: random strings vs. identifiers."""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    base64,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    pmod,
    position,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from jornada.llm.expressions import let, string_or_empty, total

TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_ALPHABET = _BASE64 + "_-"
_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5
# Common key alphabets: base64, URL-safe base64, base62, base32, base36, hex and lowercase letters.
_KEY_ALPHABETS = (
    _BASE64,
    _BASE64[:62] + "-_",
    _BASE64[:62],
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_lowercase,
)
# Common source code words, to supplement corpora that contain little code.
_CODE_WORDS = (
    "abstract account application array async background buffer builder cache callback check class client column "
    "config connection context controller count create database default delete directory document download element "
    "error event exception factory field file format function get group handler header http image index input "
    "instance item java json key length library list local logger manager max message method model module name "
    "network number object option output package parameter path project property public query queue read request "
    "response result server service session set size source status stream string system table test thread timeout "
    "type update url user util value version view window worker write xml zone"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios per character transition, and the thresholds for classifying a token as random.

    A token is random if it has at least ``min_length`` characters, a total log-likelihood ratio of at least
    ``min_ratio``, and a mean of at least ``min_ratio_per_character``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_ratio: float = 12.0
    min_ratio_per_character: float = 0.4

    def log_likelihood_ratio(self, token: Column) -> Column:
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return total(
            transform(_transitions(token), lambda transition: lookup[transition]),
            "double",
        )

    def is_random(self, token: Column) -> Column:
        threshold = greatest(
            lit(self.min_ratio), self.min_ratio_per_character * length(token)
        )
        return self.log_likelihood_ratio(token) >= threshold


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``token`` and ``is_random``, skipping rows where either is null.

    The number of counts collected to the driver is bounded by the square of the alphabet size. A model trained
    on empty input classifies no token as random.
    """
    transitions = samples.select(
        col("is_random").cast("boolean"),
        explode(_transitions(col("token"))).alias("step"),
    )
    counts = Counter(
        {
            (label, transition): n
            for label, transition, n in transitions.groupBy("is_random", "step")
            .count()
            .collect()
        }
    )
    state_totals = Counter()
    for (label, transition), n in counts.items():
        state_totals[label, transition // _STATES] += n

    def probability(label: bool, transition: int) -> float:
        return (counts[label, transition] + _SMOOTHING) / (
            state_totals[label, transition // _STATES] + _SMOOTHING * _STATES
        )

    ratios = (
        math.log(probability(True, transition) / probability(False, transition))
        for transition in range(_STATES**2)
    )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in ratios))


def generate_synthetic_samples(
    docs: DataFrame, max_documents: int = 200, n_keys: int = 2000
) -> DataFrame:
    """Generate random keys and word-based identifiers to train on when no labelled data is available.

    Words come from a built-in list and from the ``max_documents`` documents with the lowest hashes, so the model
    covers the corpus's languages. ``n_keys`` keys are generated per key alphabet.
    """
    spark = docs.sparkSession
    digest = substring(base64(unhex(sha2(col("id").cast("string"), 256))), 1, 40)
    keys = array(
        *(
            translate(digest, _BASE64, (alphabet * 4)[:64])
            for alphabet in _KEY_ALPHABETS
        )
    )
    random_samples = spark.range(n_keys).select(
        explode(keys).alias("token"), lit(True).alias("is_random")
    )

    sampled_docs = (
        docs.orderBy(xxhash64("doc_id", "text"))
        .limit(max_documents)
        .select(string_or_empty("text").alias("text"))
    )
    vocabulary = F.filter(
        split("text", r"[\s\p{Punct}]+"), lambda word: word.rlike("^[A-Z]?[a-z]{2,30}$")
    )
    hashed_words = transform(
        split(lit(_CODE_WORDS), " "),
        lambda w: struct(xxhash64(w, "id"), w.alias("word")),
    )
    word_lists = sampled_docs.select(array_distinct(vocabulary).alias("words")).union(
        spark.range(100).select(sort_array(hashed_words)["word"])
    )
    pairs = word_lists.select(inline(let(col("words"), _adjacent_word_pairs)))
    return random_samples.union(
        pairs.select(
            explode(_generate_identifiers(col("first"), col("second"))), lit(False)
        )
    )


def _adjacent_word_pairs(words: Column) -> Column:
    return transform(
        words,
        lambda word, i: struct(
            word.alias("first"), words[(i + 1) % size(words)].alias("second")
        ),
    )


def _generate_identifiers(first: Column, second: Column) -> Column:
    """Combine two words in common naming styles, and add a sample resembling a date, version or card number."""
    pair_hash = pmod(xxhash64(first, second), lit(10**12))
    separator = lit(["_", "-", "/"])[pair_hash % 3]
    return array(
        concat(first, second),
        concat(initcap(first), initcap(second)),
        concat(first, separator, second),
        upper(concat(first, lit("_"), second)),
        when(pair_hash % 8 == 0, concat(first, pair_hash % 100, separator, second))
        .when(
            pair_hash % 8 == 1,
            concat(first, separator, pair_hash % 10_000, separator, pair_hash % 97),
        )
        .otherwise(pair_hash.cast("string")),
    )


def _transitions(token: Column) -> Column:
    """Encode each character transition as an integer. State 0 is the start state or an out-of-alphabet character."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(_ALPHABET))
    )
    return let(
        when(token != "", states),
        lambda path: transform(
            path, lambda state, i: coalesce(get(path, i - 1), lit(0)) * _STATES + state
        ),
    )
