"""Mine collocations per language: word n-grams that occur far more often than the counts of their parts would suggest.

1. Count words and assign dense ids to those frequent enough to appear in a frequent phrase. Each shard receives
   only the ids of its own words through a join, so the vocabulary size is unbounded.
2. Count each shard's id n-grams in counting quotient filters, one per key range. Merge the sorted filters of a range
   across shards in a multi-stage shuffle, and decode the frequent keys back into ids. All counts are exact.
3. Score the frequent phrases against their parts, prune subsumed phrases and rank the rest in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, over
from tidemark.joins import skew_join
from tidemark.llm.arrays import row_indices, find_runs
from tidemark.llm.quotient_filter import (
    FILTER,
    PhraseKeyCodec,
    QuotientFilter,
    sum_by_key,
    merge,
)
from tidemark.llm.relay import ShuffleStage, plan_stages_for_shards
from tidemark.llm.shards import SHARD_BYTES, Shards
from tidemark.llm.texts import Columns, TextBuffer, release_memory, translate
from tidemark.operators.ordering import with_global_row_number
from tidemark.session import materialize_as_table

# Phrases never span a phrase delimiter. Words end at either kind of delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

# The maximum score, reached by a phrase whose parts occur nowhere else.
SCORE_SCALE = 1_000_000

_IS_PHRASE_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(
    byte not in PHRASE_DELIMITERS + WORD_DELIMITERS for byte in range(256)
)
_FILTERS_SCHEMA = f"node int, size int, {FILTER}"
_MERGE_KEYS = ["node", "size"]
_PHRASES_SCHEMA = "ids array<bigint>, count bigint"


class _ShardWords:
    """A shard's words, dictionary-encoded by (language, word) as `codes`, with segment ids (`pieces`) and `copies`."""

    def __init__(self, rows: pa.Table, texts: TextBuffer):
        texts = texts.ascii_lower()
        spans = find_runs(translate(texts.data, _IS_WORD_BYTE), texts.offsets)
        row_idx = row_indices(spans.offsets)
        self.pieces = row_idx + np.searchsorted(
            np.flatnonzero(translate(texts.data, _IS_PHRASE_DELIMITER)), spans.starts
        )
        self.copies = rows["copies"].to_numpy()[row_idx]

        words = texts.take(spans.starts, spans.ends).dictionary_encode()
        languages = rows["lang"].combine_chunks().dictionary_encode()
        pair_keys = (
            languages.indices.to_numpy().astype(np.int64)[row_idx] << 32
            | words.indices.to_numpy()
        )
        pairs = pa.array(pair_keys).dictionary_encode()
        language_idx, word_idx = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        self.codes = pairs.indices.to_numpy()
        self.languages = languages.dictionary.take(language_idx)
        self.spellings = words.dictionary.take(word_idx)


def _count_words(rows: pa.Table, texts: TextBuffer) -> Columns:
    words = _ShardWords(rows, texts)
    return {
        "lang": words.languages,
        "word": words.spellings,
        "count": np.bincount(words.codes, words.copies),
        "shard": pa.repeat(rows["shard"][0], len(words.spellings)),
        "code": np.arange(len(words.spellings)),
    }


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side steps: build filters from a shard, merge and split them by key range, and decode frequent phrases."""

    id_bits: int
    longest: int
    least_count: int

    def fill(
        self, stage: ShuffleStage, rows: pa.Table, texts: TextBuffer, vocab: pa.Table
    ) -> pa.Table:
        words, filters = _ShardWords(rows, texts), []
        ids = np.full(len(words.spellings), -1)
        ids[vocab["code"].to_numpy()] = vocab["id"].to_numpy()
        ids = ids[words.codes]
        can_extend = np.append(
            (ids[1:] >= 0) & (words.pieces[1:] == words.pieces[:-1]), False
        )
        starts = np.flatnonzero(ids >= 0)
        for size in range(2, self.longest + 1):
            starts = starts[can_extend[starts + size - 2]]
            keys = PhraseKeyCodec(size, self.id_bits).encode(
                ids[starts + np.arange(size)[:, None]]
            )
            filters.append(
                self._cut(
                    stage,
                    rows["shard"][0].as_py(),
                    size,
                    *sum_by_key(keys, words.copies[starts]),
                )
            )
        return pa.concat_tables(filters, promote_options="default")

    def pass_on(self, stage: ShuffleStage, filters: pa.Table) -> pa.Table:
        return self._cut(stage, filters["node"][0].as_py(), *self._merged(filters))

    def frequent(self, filters: pa.Table) -> Columns:
        size, keys, counts = self._merged(filters)
        is_frequent = counts >= self.least_count
        ids = PhraseKeyCodec(size, self.id_bits).decode(keys[:, is_frequent]).T.ravel()
        phrases = pa.LargeListArray.from_arrays(np.arange(0, len(ids) + 1, size), ids)
        return {"ids": phrases, "count": counts[is_frequent]}

    def _merged(self, filters: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
        release_memory()
        size = filters["size"][0].as_py()
        rows = filters.select(QuotientFilter._fields).to_pylist()
        return size, *merge(
            (QuotientFilter(**row) for row in rows),
            PhraseKeyCodec(size, self.id_bits).widths,
        )

    def _cut(
        self,
        stage: ShuffleStage,
        source_node: int,
        size: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        (nodes, offsets), widths = (
            stage.route(source_node, keys[0]),
            PhraseKeyCodec(size, self.id_bits).widths,
        )
        filters = [
            QuotientFilter.of(keys[:, a:b], counts[a:b], widths)
            for a, b in pairwise(offsets)
            if a < b
        ]
        fields = {
            name: [getattr(qf, name) for qf in filters]
            for name in QuotientFilter._fields
        }
        return pa.table(
            {
                "node": nodes[np.diff(offsets) > 0],
                "size": np.full(len(filters), size),
                **fields,
            }
        )


@dataclass(frozen=True)
class CollocationMiner:
    """Scores and ranks candidate phrases: two to `longest` words, occurring at least `least_count` times in a language.

    Splitting a phrase of count `a` into parts of counts `l` and `r` scores `SCORE_SCALE * a * a / (l * r)`, rounded
    down. The lowest-scoring split is used, with ties going to the first. A candidate is dropped if a longer candidate
    contains it and has at least `subsumed_percent` of its count. `shard_bytes` and `fan_bits` only affect performance.

    ASCII letters are lowercased. Null and empty texts are ignored, duplicate rows are all counted, document ids have
    no effect, and a null `lang` becomes `UNKNOWN_LANGUAGE`. A language with no candidates produces no rows.
    """

    longest: int = 3
    least_count: int = 10
    subsumed_percent: int = 50
    shard_bytes: int = SHARD_BYTES
    fan_bits: int = 9

    def __post_init__(self) -> None:
        if self.longest < 2 or self.least_count < 1:
            raise ValueError(
                "A phrase has at least two words, and occurs at least once."
            )

    def count(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return three materialized tables: total words per language, frequent words and candidate phrases.

        Their columns are (`lang`, `n`), (`id`, `lang`, `word`, `count`) and (`ids`, `count`), respectively.
        """
        shards = Shards.of(
            docs, self.shard_bytes, lang=f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}')"
        )
        shard_counts = materialize_as_table(
            shards.visit(
                _count_words,
                "lang string, word string, count bigint, shard int, code int",
            )
        )
        languages = materialize_as_table(
            shard_counts.groupBy("lang").agg(*exprs("sum(count) AS n"))
        )
        word_counts = shard_counts.groupBy("lang", "word").agg(
            *exprs("sum(count) AS count")
        )
        frequent_words = materialize_as_table(
            word_counts.filter(f"count >= {self.least_count}")
        )
        words = with_global_row_number(frequent_words, ["word", "lang"], "id", after=-1)

        counter = _PhraseCounter(
            max(frequent_words.count().bit_length(), 1), self.longest, self.least_count
        )
        first_stage, *later_stages = plan_stages_for_shards(shards, self.fan_bits)
        shard_vocab = shard_counts.join(words, ["word", "lang"]).select(
            "shard", "code", "id"
        )
        filters = shards.visit_with(
            shard_vocab, partial(counter.fill, first_stage), _FILTERS_SCHEMA
        )
        for stage in later_stages:
            filters = shards.by_group(
                filters, _MERGE_KEYS, partial(counter.pass_on, stage), _FILTERS_SCHEMA
            )
        return (
            languages,
            words,
            materialize_as_table(
                shards.by_group(filters, _MERGE_KEYS, counter.frequent, _PHRASES_SCHEMA)
            ),
        )

    def mine(self, docs: DataFrame, top_k: int = 2000) -> DataFrame:
        """Return the `top_k` phrases per language: `lang`, 1-based `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

        Phrases are ranked by score descending, then count descending, then phrase in byte order.
        """
        languages, words, candidates = self.count(docs)
        num_salts = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")

        def keep_top_k(
            rows: DataFrame, rank_function: str, partition_by: list[str], order_by: str
        ) -> DataFrame:
            ranked = rows.withColumn(
                "rank",
                *exprs(f"bigint({rank_function} {over(partition_by, order_by)})"),
            )
            return ranked.filter(f"rank <= {top_k}")

        # Rank each language within salted partitions first, and decode only each partition's top phrases to text.
        salted = self._scored(words, candidates).selectExpr(
            "*", f"pmod(xxhash64(ids), {num_salts}) AS salt"
        )
        phrases = (
            keep_top_k(salted, "rank()", ["lang", "salt"], "score DESC, a DESC")
            .selectExpr("*", "posexplode(ids) AS (place, id)")
            .transform(skew_join, words.select("id", "word"), "id")
            .groupBy(*salted.columns)
            .agg(
                *exprs(
                    "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS phrase"
                )
            )
        )
        for partition_by in (["lang", "salt"], ["lang"]):
            phrases = keep_top_k(
                phrases, "row_number()", partition_by, "score DESC, a DESC, phrase"
            )
        return phrases.join(languages, "lang").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )

    def _scored(self, words: DataFrame, candidates: DataFrame) -> DataFrame:
        """Drop candidates subsumed by a longer one, and score the rest by their lowest-scoring split.

        Only candidates that are one word longer need checking: any intermediate phrase between a phrase and a longer
        candidate is itself a candidate, and is at least as frequent as the longer one.
        """
        subphrases_expr = "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids)))) AS ids"
        unsubsumed = (
            candidates.selectExpr("ids", "count AS a", "bigint(NULL) AS longer")
            .union(
                candidates.filter("size(ids) > 2").selectExpr(
                    subphrases_expr, "NULL", "count"
                )
            )
            .groupBy("ids")
            .agg(*exprs("max(a) AS a", "max(longer) AS longer"))
            .filter(f"(100 * longer >= {self.subsumed_percent} * a) IS NOT TRUE")
        )
        part_counts = words.selectExpr("array(id) AS part", "count", "lang").union(
            candidates.selectExpr("*", "NULL")
        )
        score_expr = f"CAST(a AS decimal(19, 0)) * a * {SCORE_SCALE} DIV (CAST(l AS decimal(19, 0)) * r) AS score"
        return (
            unsubsumed.selectExpr(
                "ids", "a", "explode(sequence(1, size(ids) - 1)) AS cut"
            )
            .selectExpr("*", "slice(ids, 1, cut) AS part")
            .transform(skew_join, part_counts.withColumnRenamed("count", "l"), "part")
            .withColumn("part", *exprs("slice(ids, cut + 1, size(ids))"))
            .transform(skew_join, part_counts.selectExpr("part", "count AS r"), "part")
            .groupBy("ids", "a")
            .agg(
                *exprs(
                    "max(lang) AS lang",
                    f"min(struct({score_expr}, cut, l, r)) AS weakest",
                )
            )
            .selectExpr("lang", "ids", "a", "weakest.l", "weakest.r", "weakest.score")
        )
