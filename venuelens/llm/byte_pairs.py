"""Byte-level BPE encoding and decoding, run as DuckDB queries within each Spark partition.

No shuffle is needed. A partition's distinct words become rows of (word, position, token), and a
recursive query joins them with the merge table until no pair can be merged. Token ids are packed
as little-endian unsigned 32-bit integers, matching the training shard format.

All operators preserve every row, including duplicates, and all other columns; an existing column
with the same name as an output is replaced. Null text is treated as empty and has no tokens. Texts
are never truncated, and special tokens are treated as ordinary text.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, length, lit, substring, transform

from venuelens.functions.text import ColumnOrName, as_column
from venuelens.llm.batches import ByteChunks, map_byte_chunks
from venuelens.llm.columns import index_range, let, with_struct_fields
from venuelens.llm.vocabulary import Vocabulary

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000
LONG_WORD_BYTES = 128

# Each iteration merges the leftmost lowest-rank pair in every word. The pair's left row is dropped
# and its right row gets the merged token, so `following` stays correct for every row.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 32 | position) AS pair
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        ), marked AS (
            SELECT state.*, (pair >> 32)::UINTEGER AS merged, (pair & 4294967295)::INTEGER AS cut
            FROM state LEFT JOIN best USING (word)
            WHERE NOT done
        )
        SELECT word,
               if(position > cut, position - 1, position),
               if(position = cut + 1, merged, token),
               if(position = cut - 1, merged, following),
               cut IS NULL
        FROM marked
        WHERE position IS DISTINCT FROM cut
    )
)
SELECT word, position, token FROM state WHERE done
"""

# Merging one pair per iteration is quadratic in word length. Training ranks a token after its
# parts, so the next iterations would merge the remaining occurrences of the same pair from left to
# right. For long words, merge them all in one iteration, which gives the same result.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE state(word, position, token, done) AS (
    SELECT word, position, token, false FROM word_bytes
    UNION ALL (
        WITH paired AS (
            SELECT word, token, lead(token) OVER along AS following,
                   (row_number() OVER along - 1)::INTEGER AS place
            FROM state WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY position)
        ), ranked AS (
            SELECT word, place, token, merged, min(merged) OVER (PARTITION BY word) AS best
            FROM paired LEFT JOIN merges USING (token, following)
        ), marked AS (
            SELECT *, (place - max(if(merged = best, -1, place)) OVER along) % 2 = 1 AS taken
            FROM ranked
            WINDOW along AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING)
        )
        SELECT word, place, if(taken, merged, token), best IS NULL
        FROM marked
        QUALIFY NOT lag(taken, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
)
SELECT word, position, token FROM state WHERE done
"""

DECODE_TEXTS_SQL = """
SELECT text, string_agg(spelling, '' ORDER BY position), count(*)
FROM text_tokens JOIN spellings USING (token)
GROUP BY text
"""


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` and add the packed ids as `token_ids`."""
    ids = _apply_codec(
        docs,
        "text",
        vocabulary,
        "binary",
        lambda c, texts: _to_binary_array(c.encode(texts)),
    )
    return docs.withColumn("token_ids", ids)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed `token_ids` and add the resulting bytes as `decoded`.

    Null input decodes to empty bytes. Truncated or out-of-vocabulary ids produce null.
    """
    decoded = _apply_codec(
        docs,
        "token_ids",
        vocabulary,
        "binary",
        lambda c, ids: _to_binary_array(c.decode(ids)),
    )
    return docs.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def encode_and_decode(codec: _Codec, texts: list[bytes]) -> pa.Array:
        ids = codec.encode(texts)
        arrays = [_to_binary_array(ids), _to_binary_array(codec.decode(ids))]
        return pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])

    return_type = "struct<token_ids: binary, decoded: binary>"
    return with_struct_fields(
        docs, _apply_codec(docs, "text", vocabulary, return_type, encode_and_decode)
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of each `text`, without sending the ids back to Spark."""

    def get_token_counts(codec: _Codec, texts: list[bytes]) -> pa.Array:
        return pa.array(
            [len(ids) // TOKEN_DTYPE.itemsize for ids in codec.encode(texts)],
            pa.int64(),
        )

    return docs.withColumn(
        "n_tokens", _apply_codec(docs, "text", vocabulary, "bigint", get_token_counts)
    )


def unpack_token_ids(token_ids: ColumnOrName) -> Column:
    """Unpack binary token ids into an array of integers."""

    def unpack_id(packed: Column, index: Column) -> Column:
        id_bytes = [
            substring(packed, index * 4 + offset, lit(1)) for offset in (4, 3, 2, 1)
        ]
        return conv(F.hex(concat(*id_bytes)), 16, 10).cast("bigint")

    def unpack_all(packed: Column) -> Column:
        return transform(
            index_range((length(packed) / 4).cast("int")),
            lambda i: unpack_id(packed, i),
        )

    return let(as_column(token_ids), unpack_all)


class _Codec:
    """Per-partition BPE codec backed by DuckDB tables, with a cache of recently tokenized words."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self.database = database
        self.split = regex.compile(vocabulary.pattern).findall
        self.byte_tokens = np.array(vocabulary.byte_tokens, TOKEN_DTYPE)
        database.from_arrow(vocabulary.merges).create("merges")
        database.from_arrow(vocabulary.spellings).create("spellings")
        self._forget_words()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.numbers) > WORD_CACHE_SIZE:
            self._forget_words()
        num_cached = len(self.numbers)
        get_word_id = self.numbers.__getitem__
        text_word_ids = [
            list(map(get_word_id, self.split(text.decode(errors="replace"))))
            for text in texts
        ]
        self._learn_words(
            [word.encode() for word in islice(self.numbers, num_cached, None)]
        )

        word_ids = np.fromiter(chain.from_iterable(text_word_ids), np.int64)
        lengths = self.starts[word_ids + 1] - self.starts[word_ids]
        offsets = _sequence_offsets(lengths)
        cache_indices = np.repeat(
            self.starts[word_ids] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        text_offsets = offsets[_sequence_offsets(list(map(len, text_word_ids)))]
        return [
            ids.tobytes()
            for ids in np.split(self.tokens[cache_indices], text_offsets[1:-1])
        ]

    def decode(self, packed: list[bytes]) -> list[bytes | None]:
        ids = [
            np.frombuffer(buf, TOKEN_DTYPE, len(buf) // TOKEN_DTYPE.itemsize)
            for buf in packed
        ]
        text_indices, positions = _sequence_positions(np.array(list(map(len, ids))))
        token_table = pa.table(
            {"text": text_indices, "position": positions, "token": np.concatenate(ids)}
        )
        self.database.register("text_tokens", token_table)
        decoded = [None if buf else b"" for buf in packed]
        for text_index, decoded_text, num_matched in self.database.execute(
            DECODE_TEXTS_SQL
        ).fetchall():
            if num_matched * TOKEN_DTYPE.itemsize == len(packed[text_index]):
                decoded[text_index] = decoded_text.encode("latin-1")
        return decoded

    def _forget_words(self) -> None:
        """Reset the word cache, in which word id n maps to `tokens[starts[n]:starts[n + 1]]`."""
        self.numbers = defaultdict(count().__next__)
        self.tokens, self.starts = np.empty(0, TOKEN_DTYPE), np.zeros(1, np.int64)

    def _learn_words(self, words: list[bytes]) -> None:
        if not words:
            return
        word_lengths = np.array(list(map(len, words)))
        word_indices, positions = _sequence_positions(word_lengths)
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(positions, -1) == 0)
        token_table = pa.table(
            {
                "word": word_indices,
                "position": positions,
                "token": tokens,
                "following": next_tokens,
            }
        )
        is_long = (word_lengths > LONG_WORD_BYTES)[word_indices]
        results = []
        for query, mask in (
            (MERGE_LEFTMOST_PAIR_SQL, ~is_long),
            (MERGE_ALL_OCCURRENCES_SQL, is_long),
        ):
            if mask.any():
                self.database.register("word_bytes", token_table.filter(mask))
                results.append(self.database.execute(query).fetchnumpy().values())
        word_indices, positions, tokens = map(np.concatenate, zip(*results))
        offsets = _sequence_offsets(np.bincount(word_indices))
        ordered_tokens = np.empty(len(tokens), TOKEN_DTYPE)
        ordered_tokens[offsets[word_indices] + positions] = tokens
        self.starts = np.concatenate([self.starts, len(self.tokens) + offsets[1:]])
        self.tokens = np.concatenate([self.tokens, ordered_tokens])


def _apply_codec(
    docs: DataFrame,
    column: str,
    vocabulary: Vocabulary,
    return_type: str,
    func: Callable[[_Codec, list[bytes]], pa.Array],
) -> Column:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def process_partition(chunks: ByteChunks) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1}) as database:
            codec = _Codec(database, broadcast_vocabulary.value)
            for chunk in chunks:
                # Copies of a document are adjacent in a data mix, so deduplicate within each chunk.
                index_by_value = {
                    value: index for index, value in enumerate(dict.fromkeys(chunk))
                }
                yield func(codec, list(index_by_value)).take(
                    [index_by_value[value] for value in chunk]
                )

    return map_byte_chunks(column, process_partition, return_type)


def _to_binary_array(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary())


def _sequence_offsets(lengths) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _sequence_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and within-sequence position of each concatenated element."""
    seq_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return seq_indices, (
        np.arange(len(seq_indices)) - _sequence_offsets(lengths)[seq_indices]
    ).astype(np.int32)
