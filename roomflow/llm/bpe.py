"""BPE encoding and decoding of whole texts, re-using what repeats across documents.

A rolling hash over the last bytes cuts every text into chunks wherever the
hash meets a pattern, so a passage that several documents share gives the same
chunks in each of them.  A chunk is encoded once per worker and its ids are
looked up afterwards.  Cuts fall anywhere, also inside words, so each join of
two chunks is repaired: the piece between the last white space before the cut
and the first one after it is encoded anew.  White space always ends a token
of the tokenizers this module accepts, so both sides agree exactly from there
on; ``Codec`` checks that property when it loads a tokenizer and encodes whole
texts if it doesn't hold.

Null texts count as empty and give no tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import tables, words

TOKENIZER_FILE = "word_bpe_49k.json"
_WHITE = b" \t\n\r\x0b\x0c"
# Entries each worker keeps: at about 200 bytes a word and 2 kB a chunk, some 200 MB.
_WORDS_KEPT, _CHUNKS_KEPT = 600_000, 20_000
# Words of Western European letters, digits and ASCII signs (no apostrophe, no "<"):
# lower-casing and splitting them needs none of the tokenizer's general machinery.
_SIMPLE = re.compile(rb"(?:[!-&(-;=-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Byte-level tokenizers write byte b of a longer character as one letter: itself
# where it is printable Latin-1, else the next free one from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTER_OF = {b: chr(b) for b in _PRINTABLE}
_LETTER_OF |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BYTE_LETTERS = {c: "".join(_LETTER_OF[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class Codec:
    """Encodes and decodes with one tokenizer, remembering words and chunks."""

    def __init__(self, definition: str, chunk_bits: int = 9) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mask = np.uint32((1 << chunk_bits) - 1)
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.plain = self.tokenizer.decoder is None
        probe = ["Ab", "c,", "'d", "9", "é"]
        apart = [i for w in probe for i in self._ids(w)]
        self.splits = all(self._ids(s.join(probe)) == apart for s in (" ", "\n", "\t \r\n", "\x0b\x0c"))
        self.direct = True  # if the short way gives the tokenizer's own ids for all of these
        tries = ["Über-all", "ÉTÉ,", "a1b22.", "(«x»)", "x!?y", "straße", "Ab-9_c", "%%%$", "naïve)", "The", "é"]
        self.direct = all(self._word(w.encode()) == array("I", self._ids(w)).tobytes() for w in tries)
        self.words.clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: bytes) -> bytes:
        """Packed ids of one word, remembered."""
        if self.direct and _SIMPLE.fullmatch(word):
            found = _PIECES.findall(word.decode().lower())
            known, encode = self.pieces.get, self._piece
            got = b"".join([known(p) or encode(p) for p in found])
        else:
            got = array("I", self._ids(word.decode())).tobytes()
        if len(self.words) > _WORDS_KEPT:
            self.words.clear()
        self.words[word] = got
        return got

    def _piece(self, piece: str) -> bytes:
        """Packed ids of one run of letters, one digit or one run of signs."""
        if len(self.pieces) > _WORDS_KEPT:
            self.pieces.clear()
        letters = piece if piece.isascii() else piece.translate(_BYTE_LETTERS)
        got = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return got

    def _of_words(self, found: list[bytes]) -> bytes:
        """Packed ids of words, in order."""
        known, encode = self.words.get, self._word
        return b"".join([known(w) or encode(w) for w in found])

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """A chunk's part before its first white space, the ids of the words
        between, and the part after the last; without white space, (chunk, None, b"")."""
        if (got := self.chunks.get(chunk)) is not None:
            return got
        found = chunk.split()
        head = b"" if chunk[:1] in _WHITE_BYTES else found[0]
        if head == chunk:
            got = (chunk, None, b"")
        else:
            tail = b"" if chunk[-1:] in _WHITE_BYTES else found[-1]
            got = (head, self._of_words(found[bool(head) : len(found) - bool(tail)]), tail)
        if len(self.chunks) > _CHUNKS_KEPT:
            self.chunks.clear()
        self.chunks[chunk] = got
        return got

    def encode(self, text: bytes, cuts: list[int]) -> bytes:
        """Ids of a UTF-8 text as packed little-endian 32-bit integers."""
        if not self.splits:
            return np.array(self._ids(text.decode()), "<u4").tobytes()
        out, open_word, at = [], b"", 0
        for cut in (*cuts, len(text)):
            if cut == at:
                continue
            head, inner, tail = self._chunk(text[at:cut])
            at = cut
            open_word += head
            if inner is None:
                continue
            if open_word:  # the join: what stands across the cut is encoded as one
                out.append(self._of_words([open_word]))
            out.append(inner)
            open_word = tail
        if open_word:
            out.append(self._of_words([open_word]))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        found = np.frombuffer(ids, "<u4").tolist()
        if self.plain:  # a tokenizer without decoder joins its tokens with spaces
            names = self.names
            return " ".join([names[i] for i in found])
        return self.tokenizer.decode(found, skip_special_tokens=False)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where chunks start: the hash of the 8 bytes before meets the pattern."""
        if len(data) <= 8:
            return np.zeros(0, np.int64)
        h = np.zeros(len(data) - 8, np.uint32)
        for k in range(8):
            h = h * np.uint32(0x01000193) + data[k : len(data) - 8 + k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        return np.flatnonzero((h >> np.uint32(12)) & self.mask == 0) + 8


_WHITE_BYTES = {bytes([b]) for b in _WHITE}
_codecs: dict[int, Codec] = {}


def encode_and_decode(
    docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode each text and decode the ids again.

    Returns ``id_column``, ``token_ids`` (packed little-endian 32-bit
    integers) and ``decoded``.  ``definition`` is the tokenizer's JSON.  Rows
    stay where they are read: there is no shuffle.
    """
    shared = tables.share(docs.sparkSession, definition)
    schema = docs.select(F.col(id_column)).schema.add("token_ids", "binary").add("decoded", "string")
    arrow = pa.schema([("token_ids", pa.binary()), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        codec = _codecs.get(key) or _codecs.setdefault(key, Codec(shared.value))
        for batch in words.slices(batches, "text"):
            data, offsets = words.text_bytes(batch["text"])
            raw, cuts = data.tobytes(), codec.cuts(data)
            edges = np.searchsorted(cuts, offsets, side="right").tolist()
            ids = []
            for n, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                ids.append(codec.encode(raw[a:b], [c - a for c in cuts[edges[n] : edges[n + 1]].tolist() if a < c < b]))
            columns = [pa.array(ids, arrow.field(0).type), pa.array([codec.decode(x) for x in ids], pa.string())]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=[id_column, "token_ids", "decoded"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's JSON, read on the driver; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded text of encoded documents."""
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digest every document's tokens, to compare tokenizations across runs and libraries."""
    docs = tables.read(spark, root, "documents")
    return token_digests(encode_and_decode(docs, tokenizer_definition()))
