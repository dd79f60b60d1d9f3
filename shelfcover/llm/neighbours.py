"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are quantized to binary codes and hash-partitioned by id into shards of bounded size, so
heavily duplicated vectors cause no skew. Each query block searches each shard: it retrieves every
code within a Hamming radius, reranks the candidates by exact inner product, and emits only the
top k. Each query uses the smallest radius that contains enough distinct codes, and that candidate
count is calibrated against brute-force search when the index is built.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from shelfcover.llm.arrays import lengths_to_offsets, pack, unpack
from shelfcover.llm.hamming import MultiIndex, Quantizer
from shelfcover.llm.tasks import Batches, map_batches, map_cogroups
from shelfcover.sources.storage import Location, ScratchSpace, materialize

_RESULTS_SCHEMA = "query_id long, vec_id long, score double"

# The sample's last rows train the rotation, and its first rows serve as calibration queries.
_ROTATION_SAMPLE_ROWS = 4096
_CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching a vector index.

    Attributes:
        neighbours: number of neighbours returned per query.
        recall: fraction of the true neighbours that calibration queries must find.
        substrings, substring_bits: substrings per code and bits per substring. A hash table should
            have about as many buckets as a shard has rows, and a code about four bits per dimension.
        shard_rows: average rows per shard. The first shard is the training and calibration sample,
            and the only data collected to the driver.
        block_queries: average number of queries that search a shard in one task.
        seed: random seed for the initial rotation.
    """

    neighbours: int = 20
    recall: float = 0.97
    substrings: int = 20
    substring_bits: int = 13
    shard_rows: int = 2**14
    block_queries: int = 2**10
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.neighbours < 1
            or not 0 < self.recall <= 1
            or not 0 < self.substring_bits <= 16
        ):
            raise ValueError(f"not a usable search: {self}")


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `entries` (`shard`, `vec_id`, `embedding`, `code`) and their search parameters.

    Both vectors and queries are rows of `vec_id` and `embedding`. Rows with a null id are dropped,
    as are vectors that are null, empty, all zero, or contain a null or non-finite component. Rows
    are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded.
    """

    entries: DataFrame
    shards: int
    quantizer: Quantizer
    candidates: int
    settings: SearchConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchConfig = SearchConfig()
    ) -> VectorIndex:
        """Train the quantizer on a sample and index every vector."""
        with ScratchSpace(vectors.sparkSession) as scratch:
            valid_vectors = scratch.store(_clean_vectors(vectors))
            count, dim = valid_vectors.agg(
                F.count("*"), F.max(size("embedding"))
            ).first()
            num_shards, dim = max(ceil(count / settings.shard_rows), 1), dim or 1
            sharded = valid_vectors.select(_part(num_shards).alias("shard"), "*")

            first_shard = sharded.filter(col("shard") == 0).toArrow().sort_by("vec_id")
            sample = (
                _to_matrix(first_shard["embedding"], dim)
                if len(first_shard)
                else np.ones((1, dim))
            )
            np.random.default_rng(settings.seed).shuffle(sample)
            code_shape = settings.substrings, settings.substring_bits
            quantizer = Quantizer.learn(
                sample[-_ROTATION_SAMPLE_ROWS:], *code_shape, settings.seed
            )
            schema = f"{sharded.schema.toDDL()}, code binary"
            entries = materialize(
                map_batches(sharded, partial(_add_codes, quantizer), schema)
            )
        return cls(
            entries,
            num_shards,
            quantizer,
            _calibrate_candidate_count(sample, quantizer, settings),
            settings,
        )

    @classmethod
    def load(cls, folder: Location) -> VectorIndex:
        """Load an index written by `save`."""
        model = json.loads((folder / "model.json").read_text())
        settings = SearchConfig(**model["settings"])
        centre = np.array(model["centre"])
        rotation = np.array(model["rotation"])
        quantizer = Quantizer(
            centre, model["radius"], rotation, settings.substring_bits
        )
        entries = folder.spark.read.parquet((folder / "entries").path)
        return cls(entries, model["shards"], quantizer, model["candidates"], settings)

    def save(self, folder: Location) -> None:
        """Save the index to a new folder. The model is written last, so partial saves never load."""
        self.entries.write.parquet((folder / "entries").path)
        model = {
            "settings": asdict(self.settings),
            "shards": self.shards,
            "candidates": self.candidates,
            "centre": self.quantizer.centre.tolist(),
            "radius": self.quantizer.radius,
            "rotation": self.quantizer.rotation.tolist(),
        }
        (folder / "model.json").publish_text(json.dumps(model))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

        The score is the double-precision inner product, with ties broken by the smaller `vec_id`.
        A query never matches its own id, and gets all other vectors if there are at most
        `neighbours` of them.
        """
        valid_queries = materialize(_clean_vectors(queries))
        num_blocks = max(ceil(valid_queries.count() / self.settings.block_queries), 1)
        replicated_entries = self.entries.withColumn(
            "block", _explode_partition_ids(num_blocks)
        )
        replicated_queries = valid_queries.withColumns(
            {"block": _part(num_blocks), "shard": _explode_partition_ids(self.shards)}
        )
        search_fn = partial(
            _search_shard, self.quantizer, self.candidates, self.settings.neighbours
        )
        shard_results = map_cogroups(
            replicated_entries,
            replicated_queries,
            ["shard", "block"],
            search_fn,
            _RESULTS_SCHEMA,
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            shard_results.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= self.settings.neighbours)
            .select("query_id", "rank", "vec_id", "score")
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _part(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to rows of `dim` doubles.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lists = pa.chunked_array(embeddings).combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dim]


def _add_codes(quantizer: Quantizer, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        codes = quantizer.index_codes(
            _to_matrix(batch["embedding"], len(quantizer.centre))
        )
        offsets = np.arange(len(codes) + 1) * codes.shape[1]
        yield batch.append_column("code", pack(codes.ravel(), offsets))


def _calibrate_candidate_count(
    sample: np.ndarray, quantizer: Quantizer, settings: SearchConfig
) -> int:
    """Estimate how many distinct codes to retrieve per shard to reach the target recall."""
    codes, code_indices = np.unique(
        quantizer.index_codes(sample), axis=0, return_inverse=True
    )
    queries = sample[:_CALIBRATION_QUERIES]
    candidate_counts = [settings.neighbours + 1]
    for query_index, code in enumerate(quantizer.query_codes(queries)):
        ranked = np.argsort(-(sample @ queries[query_index]))
        neighbour_indices = code_indices[
            ranked[ranked != query_index][: settings.neighbours]
        ]
        distances = np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.intp)
        candidate_counts += (
            lengths_to_offsets(np.bincount(distances))[distances[neighbour_indices]] + 1
        ).tolist()
    return max(
        ceil(np.quantile(candidate_counts, settings.recall)), settings.neighbours + 1
    )


def _search_shard(
    quantizer: Quantizer,
    candidates: int,
    neighbours: int,
    shard: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(queries):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], len(quantizer.centre))
        codes = unpack(shard["code"], np.uint16)[0].reshape(len(shard), -1)
        unique_codes, code_indices = np.unique(codes, axis=0, return_inverse=True)
        index = MultiIndex(unique_codes, quantizer.substring_bits)
        query_vectors = _to_matrix(queries["embedding"], vectors.shape[1])
        encoded_queries = zip(
            queries["vec_id"].to_numpy(),
            query_vectors,
            quantizer.query_codes(query_vectors),
            strict=True,
        )
        for query_id, query, code in encoded_queries:
            is_candidate = np.isin(
                code_indices, index.nearest(code, candidates), kind="table"
            )
            rows = np.flatnonzero(is_candidate & (ids != query_id))
            # Unlike a matrix product, this gives equal vectors exactly equal scores.
            scores = (vectors[rows] * query).sum(axis=1)
            top_k = np.lexsort((ids[rows], -scores))[:neighbours]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])
