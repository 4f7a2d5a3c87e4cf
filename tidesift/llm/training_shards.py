"""Write a corpus as binary token shards, pre-shuffled into training order.

Document tokens are concatenated in corpus order and split into fixed-length sequences. A keyed permutation assigns each
sequence a *slot*. Shards contain only sequences, in slot order, so a trainer can read them sequentially and resume from
any slot with a single seek. ``layout.json`` holds the shard metadata. It is written last as the completion marker.

Tasks access the folder through ``pyarrow.fs``, which supports mounted filesystems, HDFS and common object stores.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesift import storage
from tidesift.llm.arrays import binary_array, lengths_to_offsets
from tidesift.llm.byte_tokenizer import ByteTokenizer
from tidesift.llm.documents import DOC_KEY, SLICE_BYTES, split_batches, to_working_df
from tidesift.llm.feistel import Permutation
from tidesift.scratch import eager_shuffle_cleanup, passing_tables

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for locating any token. ``token_type`` is a NumPy dtype, and ``end_id`` also pads the last sequence."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    seed: int
    token_type: str
    end_id: int

    @property
    def token_bytes(self) -> int:
        """The size of one token in bytes."""
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.sequences_per_shard)

    def order(self) -> Permutation:
        """Return the permutation that maps a sequence's corpus index to its slot."""
        return Permutation(self.n_sequences, self.seed)

    def slots_of(self, shard: int) -> range:
        """Return the slot range of a shard. Only the last shard may be smaller than the others."""
        return range(self.n_sequences)[shard * self.sequences_per_shard :][
            : self.sequences_per_shard
        ]


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: ByteTokenizer,
    sequence_length: int = 2_048,
    sequences_per_shard: int = 8_192,
    seed: int = 0,
    n_passes: int = 2,
) -> ShardLayout:
    """Write all documents as token shards, each document followed by the end token. ``folder`` must not exist.

    The output depends only on the rows and settings, not on partitioning or retries. Null or empty texts add no
    tokens, duplicate rows are kept, long texts span multiple sequences, and an empty input produces a layout with no
    shards. Other columns are ignored.

    Each task holds one shard in memory. Shards are written in ``n_passes`` passes over the materialized tokens, and
    each pass cleans up its shuffle files before the next starts.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, n_passes) < 1:
        raise ValueError(
            "The sizes of sequences and shards and the number of passes must be positive."
        )
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    uri = storage.qualified_uri(spark, folder)

    with passing_tables(spark) as materialize:
        runs = materialize(_build_token_runs(docs, tokenizer))
        partition_sizes = (
            runs.groupBy("part")
            .agg(F.sum("n_bytes").alias("n_bytes"))
            .toArrow()
            .sort_by("part")
        )
        partition_offsets = lengths_to_offsets(
            partition_sizes["n_bytes"].to_numpy()
        ).tolist()
        n_tokens = partition_offsets[-1] // np.dtype(tokenizer.token_type).itemsize
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            seed,
            tokenizer.token_type,
            tokenizer.end_id,
        )
        partition_starts = dict(
            zip(partition_sizes["part"].to_pylist(), partition_offsets)
        )

        n_written = 0
        for pass_index in range(n_passes):
            if shards := range(
                layout.n_shards * pass_index // n_passes,
                layout.n_shards * (pass_index + 1) // n_passes,
            ):
                n_written += _write_shards(
                    _split_into_fragments(runs, partition_starts, layout, shards),
                    layout,
                    uri,
                    len(shards),
                )
    if n_written != partition_offsets[-1]:
        raise RuntimeError(
            f"The shards in {folder} got {n_written} of {partition_offsets[-1]} bytes."
        )
    storage.write_json(spark, f"{folder}/{LAYOUT_FILE}", asdict(layout))
    return layout


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the stored sequences into a DataFrame, starting at ``first_slot``.

    The columns are ``slot``, ``sequence`` (index in corpus order), ``shard``, ``byte_offset``, ``n_tokens``
    (excluding padding) and ``tokens`` (raw bytes).
    """
    uri = storage.qualified_uri(spark, folder)
    layout = read_layout(uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, data in _read_shard(uri, layout, shard, first_slot):
                sequence_ids = layout.order().backward(slots)
                remaining_tokens = (
                    layout.n_tokens - sequence_ids * layout.sequence_length
                )
                columns = {
                    "slot": slots,
                    "sequence": sequence_ids,
                    "shard": slots // layout.sequences_per_shard,
                    "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                    "n_tokens": np.minimum(remaining_tokens, layout.sequence_length),
                    "tokens": binary_array(
                        data, layout.stride * np.arange(len(slots) + 1)
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    shards = range(first_slot // layout.sequences_per_shard, layout.n_shards)
    schema = "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, tokens binary"
    return spark.range(
        shards.start, shards.stop, numPartitions=max(len(shards), 1)
    ).mapInArrow(read_partition, schema)


def stream_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token IDs in training order, starting at ``first_slot``. No Spark session is required."""
    layout = read_layout(uri)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        for _, data in _read_shard(uri, layout, shard, first_slot):
            yield from data.view(layout.token_type).reshape(-1, layout.sequence_length)


def read_layout(uri: str) -> ShardLayout:
    """Read the layout of a fully written shard folder, given its URI or absolute path."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_stream(f"{path}/{LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.readall()))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _build_token_runs(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Tokenize the sorted corpus into runs, each with its partition ID (``part``) and byte ``offset`` within it."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in split_batches(batches):
            if tokens := b"".join(
                map(tokenizer.encode_document, batch["text"].to_pylist())
            ):
                yield pa.record_batch(
                    dict(
                        part=[partition_id],
                        offset=[offset],
                        n_bytes=[len(tokens)],
                        tokens=[tokens],
                    )
                )
                offset += len(tokens)

    sorted_docs = (
        to_working_df(docs)
        .select(*DOC_KEY, "text")
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    return sorted_docs.mapInArrow(
        tokenize, "part bigint, offset bigint, n_bytes bigint, tokens binary"
    )


def _split_into_fragments(
    runs: DataFrame,
    partition_starts: dict[int, int],
    layout: ShardLayout,
    shards: range,
) -> DataFrame:
    """Split token runs at sequence boundaries and tag each fragment with its target ``shard`` and ``byte_offset``."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = layout.order()
        stride = layout.stride
        for batch in batches:
            for partition_id, offset, tokens in zip(
                batch["part"].to_pylist(), batch["offset"].to_pylist(), batch["tokens"]
            ):
                data = np.frombuffer(tokens.as_buffer(), np.uint8)
                start = partition_starts[partition_id] + offset
                end = start + len(data)
                boundaries = np.r_[
                    start, np.arange((start // stride + 1) * stride, end, stride), end
                ]
                shard, local_slot = np.divmod(
                    permutation.forward(boundaries[:-1] // stride),
                    layout.sequences_per_shard,
                )
                columns = {
                    "shard": shard.astype(np.int32),
                    "byte_offset": local_slot * stride + boundaries[:-1] % stride,
                    "tokens": binary_array(data, boundaries - start).cast(pa.binary()),
                }
                yield pa.record_batch(columns).filter(
                    (shard >= shards.start) & (shard < shards.stop)
                )

    return runs.mapInArrow(split_runs, "shard int, byte_offset bigint, tokens binary")


def _write_shards(
    fragments: DataFrame, layout: ShardLayout, uri: str, n_shards: int
) -> int:
    """Write each shard to a temporary file and rename it when complete. Return the bytes written, excluding padding.

    Slots are contiguous, so the range partitions are known without sampling: each task gets the slots of one shard.
    """

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, n_bytes = key[0].as_py(), 0
        n_tokens = len(layout.slots_of(shard)) * layout.sequence_length
        buffer = np.full(n_tokens, layout.end_id, layout.token_type).view(np.uint8)
        for batch in batches:
            for offset, tokens in zip(
                batch["byte_offset"].to_pylist(), batch["tokens"]
            ):
                fragment = np.frombuffer(tokens.as_buffer(), np.uint8)
                buffer[offset : offset + len(fragment)] = fragment
                n_bytes += len(fragment)
        file_system, path = _resolve_filesystem(uri)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        file_system.create_dir(path)
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(buffer)
        file_system.move(temp_path, f"{path}/{_shard_name(shard)}")
        yield pa.record_batch({"n_bytes": [n_bytes]})

    with eager_shuffle_cleanup(fragments.sparkSession):
        fragments_by_shard = fragments.repartitionById(n_shards, "shard").groupBy(
            "shard"
        )
        byte_counts = fragments_by_shard.applyInArrow(write_shard, "n_bytes bigint")
        return byte_counts.agg(F.sum("n_bytes")).first()[0]


def _read_shard(
    uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's slots and their bytes in batches, using a single seek to skip slots before ``first_slot``."""
    shard_slots = layout.slots_of(shard)
    batch_size = max(1, SLICE_BYTES // layout.stride)
    slots_to_read = shard_slots[max(first_slot - shard_slots.start, 0) :]
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(f"{path}/{_shard_name(shard)}") as file:
        if file.size() != len(shard_slots) * layout.stride:
            raise OSError(
                f"{_shard_name(shard)} in {uri} does not have the size that the layout gives it."
            )
        file.seek((len(shard_slots) - len(slots_to_read)) * layout.stride)
        for batch_start in slots_to_read[::batch_size]:
            slots = np.arange(
                batch_start, min(batch_start + batch_size, shard_slots.stop)
            )
            yield slots, np.frombuffer(file.read(len(slots) * layout.stride), np.uint8)
