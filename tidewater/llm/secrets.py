"""Secrets in texts: a wide candidate search, and a random forest that removes false findings.

Candidates are long words with digits or mixed cases, and whatever follows a
telling word such as "password", however short or plain.  The forest judges them
by length, by how their characters follow each other, by how much of them
dictionary words cover, by the path they were found under and by the words
before them.  It learns from labelled findings, such as a security team's
reviews; the dictionary is the corpus's own most frequent words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.frames import saved, slices
from tidewater.llm.tokens import common_words, lower_ascii
from tidewater.llm.words import Texts, run_hashes, windows, words
from tidewater.session import shuffle_partitions

# Words shorter than this are candidates only behind a telling word.
LEAST_LENGTH = 12
# Words before a finding that the forest sees.
NEIGHBOURS = 3
# Hashed columns for those words and for the parts of the path.
WORD_SLOTS, PATH_SLOTS = 64, 16
# At most this many labelled findings train the forest.
TRAIN_ROWS = 10_000
# Places in values that are compared with the dictionary at once.
PIECE = 1 << 20

SECRET = re.compile(r"[A-Za-z0-9+/=_.~-]{%d,}" % LEAST_LENGTH)
# Words that announce a secret, also as part of a name such as db_password, with what stands between them and the value.
TELLING = "passw(?:or)?d|passphrase|passcode|pwd|secret|token|key|credential"
TOLD = re.compile(rf"""(?i:{TELLING})s?(?![a-z])[\w-]{{0,40}}+["'`]?(?:\s*+(?::=|=>|[:=>])\s*+|\s++(?:(?:is|was)\s++)?)""")
# A value is in quotes, or goes up to white space, a closing tag or the next name=value.
QUOTED = re.compile(r"""(["'`])(?P<quoted>(?:(?!\1)[^\n])++)\1""")
STOP = re.compile(r"\s|[;&,][\w.-]{1,40}=|</|\Z")
FINDING = "start long, length long, value string, before array<string>"
KINDS = ("lower", "upper", "digit", "other")


def _kinds(value: np.ndarray) -> np.ndarray:
    return np.select([(value >= 97) & (value <= 122), (value >= 65) & (value <= 90), (value >= 48) & (value <= 57)], [0, 1, 2], 3)


def candidates(text: str) -> list[tuple[int, int, str, list[str]]]:
    """Possible secrets of a text: ``start, length, value`` in code points, and the words before, nearest first."""
    places = set()
    for match in SECRET.finditer(text):
        value = match[0].rstrip(".-_")
        value = value if value == match[0] else value.lstrip("=.-_/+~")
        value = value[value.rstrip("=").rfind("=") + 1:]  # what follows a name and "=", with its padding
        digits, upper, lower = (re.search(kind, value) for kind in ("[0-9]", "[A-Z]", "[a-z]"))
        if len(value) < LEAST_LENGTH or not (digits and (upper or lower) or upper and lower and re.search("[a-z][A-Z]", value)):
            continue
        places.add((match.start() + match[0].rindex(value), value))
    stop = -1
    for told in TOLD.finditer(text):
        start = told.end()
        if match := QUOTED.match(text, start):
            places.add((match.start("quoted"), match["quoted"]))
            continue
        start += text[start:start + 1] in ("'", '"', "`")
        if stop < start:  # else the place found for an earlier value ends this one too
            stop = STOP.search(text, start).start()
        if value := text[start:stop].rstrip(""".,;:"'`)]}>"""):
            places.add((start, value))
    found = []
    for start, value in sorted(places):
        before = re.findall(r"[^\W\d_]+", text[max(0, start - 80):start].lower())[::-1][:NEIGHBOURS]
        found.append((start, len(value), value, before))
    return found


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``<id>, path, start, length, value, before`` for every candidate in every text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            # Few texts have a long or a telling word, so most are passed over without a search.
            texts = Texts.of(batch.column("text"))
            long = words(texts)
            telling = pc.fill_null(pc.match_substring_regex(batch.column("text"), TELLING, ignore_case=True), False)
            some = np.union1d(long.owners()[long.ends - long.starts >= LEAST_LENGTH], np.flatnonzero(telling.to_numpy(zero_copy_only=False)))
            rows = [(int(i), *row) for i in some for row in candidates(batch.column("text")[int(i)].as_py())]
            if rows:
                owner, start, length, value, before = zip(*rows)
                at = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("path").take(at), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(value),
                     pa.array(before, pa.list_(pa.string()))], ["id", "path", "start", "length", "value", "before"])

    return source.mapInArrow(run, f"id {kind}, path string, {FINDING}").withColumnRenamed("id", id_col)


def dictionary(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The corpus's most frequent words as sorted tokens, counted over all texts."""
    return np.sort(common_words(F.col(text_col), docs))


def coverage(values: pa.Array, known: np.ndarray) -> np.ndarray:
    """Share of each value's characters that dictionary words of 4 to 12 letters cover."""
    texts = lower_ascii(Texts.of(values))
    size, lengths = len(texts.data), texts.ends - texts.starts
    last = np.repeat(texts.ends, lengths)
    edges = np.zeros(size + 1, dtype=np.int64)  # how many words start at a byte, less those that end before it
    for start in range(0, size if len(known) else 0, PIECE):
        at = np.arange(start, min(size, start + PIECE))
        for length in range(4, 13):
            at = at[at + length <= last[at]]
            hashes = run_hashes(texts.data, at, at + length)
            tokens = (windows(hashes, np.array([0, len(at)]), 1)[0] >> np.uint64(2)).astype(np.int64)
            hits = at[known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens]
            edges[hits] += 1
            edges[hits + length] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return (covered[texts.ends] - covered[texts.starts]) / np.maximum(1, lengths)


def with_features(findings: DataFrame, known: np.ndarray) -> DataFrame:
    """Add ``features``, the forest's input, to findings with ``path, value, before``; nulls count as empty."""

    @F.pandas_udf("array<double>")
    def shape(values):
        rows, values = [], values.fillna("")
        for value, share_known in zip(values, coverage(pa.array(values, pa.string()), known)):
            codes = np.frombuffer(value.encode(), dtype=np.uint8)
            kinds = _kinds(codes)
            steps = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16)[:16] / max(1, len(kinds) - 1)
            share = np.bincount(codes, minlength=1) / max(1, len(codes))
            entropy = -float(np.sum(share[share > 0] * np.log2(share[share > 0])))
            hexadecimal = float(re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) is not None)
            rows.append([float(len(value)), entropy, hexadecimal, float(share_known), *steps])
        return type(values)(rows)

    def slots(items: Column, count: int) -> Column:
        """Which of ``count`` hashed slots the items fall into."""
        hashed = F.transform(F.coalesce(items, F.array()), lambda item: F.pmod(F.xxhash64(item), F.lit(count)))
        return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.array_contains(hashed, i.cast("long")).cast("double"))

    parts = F.split(F.lower(F.coalesce("path", F.lit(""))), r"[^a-z]+")
    return findings.withColumn("features", array_to_vector(F.concat(shape("value"), slots(F.col("before"), WORD_SLOTS), slots(parts, PATH_SLOTS))))


def train(labelled: DataFrame, known: np.ndarray, trees: int = 40, seed: int = 7) -> RandomForestClassificationModel:
    """A forest from labelled findings ``path, value, before, secret`` (0 or 1).

    Fitted on at most ``TRAIN_ROWS`` of them, chosen by a hash of their values.
    """
    rows = (labelled.where("secret is not null and value is not null").withColumn("label", F.col("secret").cast("double"))
            .orderBy(F.xxhash64("value", "before"), "value").limit(TRAIN_ROWS))
    # The limit leaves all rows in one partition.
    spread = rows.repartition(shuffle_partitions(rows.sparkSession), "value")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="onethird")
    return forest.fit(saved(with_features(spread, known).select("label", "features"), "labelled"))


def find_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``<id>, start, length, value, score, secret`` for every candidate in every text.

    ``start`` and ``length`` are in code points.  ``score`` is the forest's
    probability that the finding is real, ``secret`` whether it is at least one
    half.  Null texts have no candidates; a null path is empty.  Without
    labelled findings, every candidate scores one half.
    """
    known = dictionary(docs, text_col)
    found = with_features(find_candidates(docs, id_col, text_col, path_col), known)
    if labelled.where("secret is not null and value is not null").isEmpty():
        return found.select(id_col, "start", "length", "value", F.lit(0.5).alias("score"), F.lit(True).alias("secret"))
    score = vector_to_array("probability")[1]
    return (train(labelled, known).transform(found).withColumn("score", score)
            .select(id_col, "start", "length", "value", "score", (F.col("score") >= 0.5).alias("secret")))
