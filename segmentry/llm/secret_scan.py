"""Credential detection in text: high-recall regexes find candidates, and a random forest filters out false positives.

The forest is trained on reviewed findings. Its features include a candidate's length, character transitions,
dictionary word coverage, document path and surrounding words.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from segmentry.llm.corpus import text_or_empty
from segmentry.llm.words import split_batches
from segmentry.sources.storage import Workspace

# One named group per candidate kind: the body of a private key, the password in a URL, a value assigned to a name,
# and a long token that is not a plain word.
CANDIDATE_PATTERN = re.compile(
    r"""PRIVATE\ KEY-----\s*+(?P<private_key>[A-Za-z0-9+/=]{16,}+(?:\r?\n[A-Za-z0-9+/=]++)*+)
    | ://[^\s:/@]++:(?P<url_password>[^\s/@]{4,}+)@
    | [=:][ \t]*+["']?(?!//)(?P<assignment>[\w+/~!@#$%^&*<>{}-]{8,}+(?:\.[\w+/-]++)*+=*+)
    | (?<![\w+-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))(?P<token>\w[\w+/-]{15,}+(?:=++(?![\w"']))?)""",
    re.VERBOSE | re.ASCII,
)
CONTEXT_CHARS = 60
# Keywords that suggest a real credential, and keywords that suggest a false positive.
SECRET_KEYWORDS = frozenset(
    "access api auth bearer credential key pass passwd password private pwd secret token".split()
)
BENIGN_KEYWORDS = frozenset(
    """changeme checksum commit default digest docs dummy example fake fixture fixtures hash here id md placeholder
    redacted sample sha test tests uuid version your""".split()
)

_FINDING_SCHEMA = pa.schema(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "value": "string",
        "before": "string",
        "after": "string",
    }
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_LENGTHS = range(12, 3, -1)


def _character_class(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


def _word_features(words: list[str], n_buckets: int) -> list[float]:
    """Return the counts of secret and benign keywords, followed by the word count of each hash bucket."""
    words, buckets = [word.lower() for word in words], [0] * n_buckets
    for word in words:
        buckets[zlib.crc32(word.encode()) % n_buckets] += 1
    return [
        sum(word in SECRET_KEYWORDS for word in words),
        sum(word in BENIGN_KEYWORDS for word in words),
        *buckets,
    ]


class Dictionary:
    """A vocabulary of common words and a character bigram model built from them."""

    def __init__(self, words: Iterable[str]):
        self.words = frozenset(words) | SECRET_KEYWORDS | BENIGN_KEYWORDS
        self.pairs = Counter(pair for word in self.words for pair in pairwise(word))
        self.firsts = Counter(letter for word in self.words for letter in word[:-1])

    @classmethod
    def of_corpus(cls, docs: DataFrame, size: int = 20_000) -> "Dictionary":
        """Build a dictionary from the ``size`` most frequent words of 4 to 12 ASCII letters in the corpus."""
        words = regexp_extract_all(
            text_or_empty(), lit(r"(?<!\w)[A-Za-z][a-z]{3,11}+(?!\w)"), 0
        )
        counts = (
            docs.select(explode(words).alias("word"))
            .groupBy(lower("word").alias("word"))
            .count()
        )
        return cls(
            row.word
            for row in counts.orderBy(desc("count"), "word").limit(size).collect()
        )

    def coverage(self, value: str) -> float:
        """Return the fraction of a lowercase value covered by known words, using left-to-right longest match."""
        position = covered = 0
        while position < len(value):
            prefixes = (value[position : position + length] for length in _WORD_LENGTHS)
            word = next(
                (
                    prefix
                    for prefix in prefixes
                    if prefix in self.words and len(prefix) > 3
                ),
                "",
            )
            position, covered = position + (len(word) or 1), covered + len(word)
        return covered / max(len(value), 1)

    def surprise(self, value: str) -> float:
        """Return the mean negative log-likelihood of a lowercase value under the character bigram model."""
        inverse_probs = [
            (self.firsts[pair[0]] + 64) / (self.pairs[pair] + 1)
            for pair in pairwise(value)
        ]
        return sum(map(math.log, inverse_probs)) / max(len(inverse_probs), 1)

    def features(self, value: str, before: str, after: str, path: str) -> list[float]:
        n_transitions = max(len(value) - 1, 1)
        lowered = value.lower()
        transitions = Counter(pairwise(map(_character_class, value)))
        return [
            len(value),
            -sum(
                n / len(value) * math.log2(n / len(value))
                for n in Counter(value).values()
            ),
            *(
                transitions[first, second] / n_transitions
                for first in range(4)
                for second in range(4)
            ),
            sum(ord(second) - ord(first) in (0, 1) for first, second in pairwise(value))
            / n_transitions,
            self.surprise(lowered),
            self.coverage(lowered),
            sum(keyword in lowered for keyword in BENIGN_KEYWORDS if len(keyword) > 3),
            *_word_features(_WORD.findall(before)[-2:], 16),
            *_word_features(_WORD.findall(after)[:2], 4),
            *_word_features(_WORD.findall(path), 8),
        ]


def _scan_batch(piece: pa.RecordBatch) -> pa.RecordBatch:
    doc_indices, rows = [], []
    for doc_index, text in enumerate(piece["text"].to_pylist()):
        for match in CANDIDATE_PATTERN.finditer(text):
            start, end = match.span(match.lastgroup)
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            doc_indices.append(doc_index)
            rows.append((match.lastgroup, start, end, text[start:end], before, after))
    findings = pa.array(rows, pa.struct(_FINDING_SCHEMA))
    doc_metadata = piece.drop_columns("text").take(pa.array(doc_indices, pa.int64()))
    return pa.record_batch(
        [*doc_metadata.columns, *findings.flatten()],
        names=[*doc_metadata.schema.names, *_FINDING_SCHEMA.names],
    )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Find all candidate credentials, in the format used to review findings for ``SecretScanner.train``.

    Returns ``doc_id``, ``path`` (from the named column), ``kind``, ``start`` and ``end`` in code points, the ``value``,
    and the text ``before`` and ``after`` it.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        col(path).cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    schema = from_arrow_schema(
        pa.schema([("doc_id", "int64"), ("path", "string"), *_FINDING_SCHEMA])
    )
    return texts.mapInArrow(
        lambda batches: map(_scan_batch, split_batches(batches)), schema
    )


def _with_features(findings: DataFrame, dictionary: Dictionary) -> DataFrame:
    broadcast_dictionary = findings.sparkSession.sparkContext.broadcast(dictionary)

    @arrow_udf("array<double>")
    def extract_features(
        value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
    ) -> pa.Array:
        columns = (
            column.fill_null("").to_pylist() for column in (value, before, after, path)
        )
        return pa.array(
            list(map(broadcast_dictionary.value.features, *columns)),
            pa.list_(pa.float64()),
        )

    return findings.withColumn(
        "features",
        array_to_vector(extract_features("value", "before", "after", "path")),
    )


@dataclass(frozen=True)
class SecretScanner:
    dictionary: Dictionary
    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Dictionary,
        *,
        max_findings: int = 50_000,
        n_trees: int = 40,
    ) -> "SecretScanner":
        """Train on reviewed findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

        Uses at most ``max_findings`` distinct findings, sampled by hash. Unlabelled rows are ignored, and other nulls
        are treated as empty strings. Unless both classes are present, no forest is trained and every candidate is
        classified as a secret.
        """
        labelled = findings.select(
            "value", "before", "after", "path", "is_secret"
        ).dropna(subset="is_secret")
        sample = (
            labelled.distinct().orderBy(xxhash64(*labelled.columns)).limit(max_findings)
        )
        with Workspace(findings.sparkSession) as workspace:
            training_df = workspace.store(
                _with_features(sample, dictionary).selectExpr(
                    "features", "double(is_secret) AS label"
                )
            )
            if not 0 < (training_df.agg(avg("label")).first()[0] or 0) < 1:
                return cls(dictionary, None)
            classifier = RandomForestClassifier(
                numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=42
            )
            return cls(dictionary, classifier.fit(training_df))

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each candidate's ``probability`` of being a credential, and ``is_secret`` for reaching ``threshold``."""
        if self.forest is None:
            scored = candidates.withColumn("probability", lit(1.0))
        else:
            predictions = self.forest.transform(
                _with_features(candidates, self.dictionary)
            )
            scored = predictions.select(
                *candidates.columns,
                vector_to_array("probability")[1].alias("probability"),
            )
        return scored.withColumn("is_secret", col("probability") >= threshold)

    def scan(
        self, docs: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Find and classify the candidates in ``docs``, returning one row per candidate without its raw value.

        Returns ``doc_id``, ``kind``, ``start``, ``end``, ``value_sha256``, ``probability`` and ``is_secret``. Null and
        empty texts have no candidates, a null path is treated as empty, and duplicate rows produce duplicate findings.
        """
        return self.judge(find_candidates(docs, path), threshold).selectExpr(
            "doc_id",
            "kind",
            "start",
            "end",
            "sha2(value, 256) AS value_sha256",
            "probability",
            "is_secret",
        )
