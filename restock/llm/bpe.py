"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

A word starts as a doubly linked list of symbols. A priority queue holds the merges that
its neighbours allow, by rank and then from the left; a merge links the new symbol to its
neighbours and queues what these now allow. Entries whose symbols have changed since are
skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from restock.llm.tokenizer_file import WORDS, WordTokenizer, byte_letters
from restock.llm.words import WordCache, kept_cache
from restock.session import ship_package

CHUNKS_KEPT = 250_000  # about 55 MB a worker process
ROWS_AT_ONCE = 500


class WordEncoder:
    """Token ids of the chunks of a text under a tokenizer's merges."""

    def __init__(self, tokenizer: WordTokenizer):
        self.key, self.special = tokenizer.key, tokenizer.special
        ids = tokenizer.vocabulary
        # A merge's rank fills the high bits of its queue entries, its place in the word the low ones.
        self.ranks = {(ids[a], ids[b]): rank << 32 for rank, (a, b) in enumerate(tokenizer.merges)}
        self.merged = [ids[a + b] for a, b in tokenizer.merges]
        self.letters = [ids[letter] for _, letter in sorted(byte_letters().items())]
        self.last_letters = [ids[letter + tokenizer.word_end] for _, letter in sorted(byte_letters().items())]

    def merge(self, symbols: list[int | None]) -> list[int]:
        """Apply the merges to a word's symbols until none is left."""
        rank_of, merged, count = self.ranks.get, self.merged, len(symbols)
        # The rank that each symbol and the next one merge with now; queue entries that differ from it are stale.
        ranks = [*map(rank_of, zip(symbols, symbols[1:])), None]
        queue = [rank + at for at, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
        while queue:
            entry = heappop(queue)
            at = entry & 0xFFFFFFFF
            if ranks[at] != entry - at:
                continue
            other = after[at]
            symbols[at] = new = merged[entry >> 32]
            symbols[other] = ranks[other] = ranks[at] = None
            after[at] = following = after[other]
            if following != count:
                before[following] = at
                ranks[at] = rank = rank_of((new, symbols[following]))
                if rank is not None:
                    heappush(queue, rank + at)
            leading = before[at]
            if leading >= 0:
                ranks[leading] = rank = rank_of((symbols[leading], new))
                if rank is not None:
                    heappush(queue, rank + leading)
        return [symbol for symbol in symbols if symbol is not None]

    def encode_word(self, word: str) -> bytes:
        """Token ids of a word, as the bytes of 32-bit numbers."""
        spelt = word.encode()
        symbols = [self.letters[byte] for byte in spelt]
        symbols[-1] = self.last_letters[spelt[-1]]
        return array("i", self.merge(symbols)).tobytes()

    def encode(self, chunk: str) -> bytes:
        """Token ids of one of a text's chunks, as the bytes of 32-bit numbers."""
        if chunk[0] == " ":
            return array("i", [self.special[chunk[1:]]]).tobytes()
        words = WORDS.findall(chunk)
        if len(words) == 1:
            return self.encode_word(words[0])
        # The same word stands in many chunks, with other signs around it, and as a chunk of its own.
        return b"".join(map(self.known().__getitem__, words))

    def known(self) -> WordCache:
        """The ids of chunks met before in this worker process."""
        return kept_cache(self.key, self.encode, CHUNKS_KEPT)


def _encoder(tokenizer: WordTokenizer) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to lists of token ids."""
    encoder = WordEncoder(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        known = encoder.known()
        # All texts write into one buffer, which the result uses as it is: no second copy of the ids is made.
        ids, ends = bytearray(), np.zeros(len(texts) + 1, np.int32)
        for row, text in enumerate(texts, 1):
            ids += b"".join(map(known.__getitem__, tokenizer.chunks(text.as_py())))
            ends[row] = len(ids) // 4
        return pa.ListArray.from_arrays(ends, np.frombuffer(ids, np.int32))

    return encode


def _decoder(tokenizer: WordTokenizer) -> Callable[[pa.Array], pa.Array]:
    """A function from lists of token ids to texts."""
    tokens = {number: token for token, number in (tokenizer.vocabulary | tokenizer.special).items()}
    strings = pa.array([tokens.get(number) for number in range(max(tokens) + 1)], pa.string())
    in_use = strings.is_valid().to_numpy(zero_copy_only=False)

    def decode(rows: pa.Array) -> pa.Array:
        numbers = rows.flatten().fill_null(-1).to_numpy()
        known = (numbers >= 0) & (numbers < len(strings))
        known[known] = in_use[numbers[known]]
        ends = np.concatenate([[0], np.cumsum(rows.value_lengths().fill_null(0).to_numpy())])
        kept = np.concatenate([[0], np.cumsum(known)])[ends].astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(kept, strings.take(pa.array(numbers[known]))), " ")
        return pc.if_else(rows.is_valid(), texts, pa.scalar(None, pa.string()))

    return decode


def _few_at_once(rows: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` on a few rows at a time, since each token takes many bytes on the way."""
    return pa.concat_arrays([work(rows.slice(at, ROWS_AT_ONCE)) for at in range(0, max(len(rows), 1), ROWS_AT_ONCE)])


def encoded(text: Column, tokenizer: WordTokenizer) -> Column:
    """The token ids of whole texts (array<int>); a null or empty text has none. No special tokens are added."""
    ship_package(SparkSession.active())
    encode = _encoder(tokenizer)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode(texts)

    # Several columns may be derived from the ids; marked like this, a text is encoded once for all of them.
    return ids.asNondeterministic()(text)


def _encode_rows(tokenizer: WordTokenizer) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches with ``text`` to smaller ones that end in ``token_ids`` instead."""
    encode = _encoder(tokenizer)

    def encode_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                yield some.drop_columns("text").append_column("token_ids", encode(some["text"]))

    return encode_rows


def encoded_rows(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """The rows of ``docs`` with ``token_ids``, last, in place of ``text``; ids as in ``encoded``.

    Ids go back to Spark a few rows at a time. The column ``encoded`` has to hold those of a whole batch of texts,
    in the Python worker and in the executor, which also keeps the texts meanwhile.
    """
    ship_package(docs.sparkSession)
    schema = StructType([field for field in docs.schema if field.name != "text"]).add("token_ids", ArrayType(IntegerType()))
    return docs.mapInArrow(_encode_rows(tokenizer), schema)


def decoded(ids: Column, tokenizer: WordTokenizer) -> Column:
    """The text of token ids: their vocabulary strings, joined by spaces; null ids give a null text.

    Unknown ids are passed over.
    """
    ship_package(SparkSession.active())
    decode = _decoder(tokenizer)

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return _few_at_once(rows, decode)

    return texts(ids)


def encoded_and_decoded(text: Column, tokenizer: WordTokenizer) -> Column:
    """``ids`` and ``text``: the token ids of whole texts and what they decode to, worked out in the same Python process."""
    ship_package(SparkSession.active())
    encode, decode = _encoder(tokenizer), _decoder(tokenizer)

    def both(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], names=["ids", "text"])

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        return _few_at_once(texts, both)

    return there_and_back.asNondeterministic()(text)
