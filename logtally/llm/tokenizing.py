"""Executor-side tokenization of texts into bounded-length pieces of token ids."""

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logtally.llm.batches import rebatch_by_text_size

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Each worker's word-to-ids cache stops growing once it reaches this size.
_CACHE_BYTES = 32 << 20
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = b" ~ "
_WORD_IDS = pa.schema([("word", pa.binary()), ("ids", pa.binary())])


class Encoder:
    """Encodes texts as token ids, packed as unsigned little-endian integers of ``id_bytes`` bytes each.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Each word is then
    tokenized once per worker and cached, which is several times faster. Otherwise texts are tokenized whole.
    """

    def __init__(
        self, tokenizer_json: str, id_bytes: int, word_cache: list[pa.RecordBatch]
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type_code = {2: "H", 4: "I"}[id_bytes]
        self._remembered = word_cache
        self._by_word = self._drops_white_space()

    def packed(self, ids: Iterable[int]) -> bytes:
        return array(self._type_code, ids).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._tokenize(texts.cast("binary").to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast("binary").dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, tokenizing any misses."""
        cache = pa.Table.from_batches(self._remembered, _WORD_IDS)
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.record_batch(
            [misses, list(self._tokenize_words(misses.to_numpy(False).tolist()))],
            _WORD_IDS,
        )
        if len(misses) and cache.nbytes < _CACHE_BYTES:
            self._remembered.append(new_entries)
        lookup = pa.Table.from_batches([*hits.to_batches(), new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _tokenize_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Tokenize words in joined chunks to halve the cost, or one at a time if a word contains the separator."""
        (separator,), id_bytes = self._tokenize([_WORD_SEPARATOR]), len(
            self.packed([0])
        )
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            parts = (
                self._tokenize([_WORD_SEPARATOR.join(chunk)])[0].split(separator)
                if len(separator) == id_bytes
                else []
            )
            is_valid_split = len(parts) == len(chunk) and not any(
                size % id_bytes for size in set(map(len, parts))
            )
            yield from parts if is_valid_split else self._tokenize(chunk)

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            self.packed(encode([text.decode()], add_special_tokens=False)[0].ids)
            for text in texts
        ]

    def _drops_white_space(self) -> bool:
        probe = " It's  one,\ttwo\r\n3 4 - É\x0b\u0301x\x0c日本 . ".encode()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ids_match = self._tokenize([probe])[0] == b"".join(
            self._tokenize(probe.split())
        )
        return ids_match and all(
            token.content.split() == [token.content] for token in added_tokens
        )


def cut_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text, append ``eos_id`` and split into pieces of ``max_length`` tokens; the last may be shorter."""
    packed_eos = encoder.packed([eos_id])
    id_bytes = len(packed_eos)
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += packed_eos
            for start in range(0, len(ids), max_length * id_bytes):
                piece = ids[start : start + max_length * id_bytes]
                rows.append(
                    (
                        doc_id,
                        start // id_bytes,
                        len(piece) // id_bytes,
                        len(ids) // id_bytes,
                        piece,
                    )
                )
        *int_columns, pieces = zip(*rows)
        columns = [
            *(pa.array(column, pa.int64()) for column in int_columns),
            pa.array(pieces, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )
