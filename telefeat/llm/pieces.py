"""SentencePiece encoding and decoding of whole corpora.

Distinct words, each with the spaces before it, are sorted, which lays them out as the depth-first
walk of a trie. A forward pass keeps the state of every prefix of the current word; the next word
goes on from their common prefix, so shared prefixes are worked out once.

For a byte-pair vocabulary the state of a prefix is the last piece of its encoding. A sequence of
pieces is what the merges would give exactly if this holds for each neighbouring pair, so each
prefix has one such piece, and following the states back from a word's end yields its encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, gather, offsets, read_table, without

MARK = "▁"  # stands for a space in the vocabulary
WORD = re.compile(r" +[^ ]*")
MAX_CACHED_WORDS = 250_000


class Vocabulary:
    """A SentencePiece byte-pair model with byte fallback, its pieces written with plain spaces."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        plain = [i for i in pieces if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i).replace(MARK, " "): i for i in plain}
        self.texts = {i: text for text, i in self.ids.items()}
        self.rank = {text: model.get_score(i) for text, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Every ending of a piece, with the piece's id if it is one itself.
        self.endings = {text[i:]: -1 for text in self.ids for i in range(len(text))} | self.ids
        self.stable: dict[int, bool] = {}
        spelled = {i: text.encode() for i, text in self.texts.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.spelling = [spelled.get(i, b"") for i in pieces]

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until no pair is a piece."""
        never = float("-inf")
        score = lambda i: self.rank.get(parts[i] + parts[i + 1], never)
        parts = list(text)
        scores = [score(i) for i in range(len(parts) - 1)]
        while scores and (best := max(scores)) > never:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i < len(scores):
                scores[i] = score(i)
            if i:
                scores[i - 1] = score(i - 1)
        return parts

    def follows(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are; `before` is 0 where nothing merges across."""
        pieces = [self.texts[i] for i in (before, piece) if i]
        return self.merged("".join(pieces)) == pieces

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Distinct words and their piece ids, by one depth-first walk over the words' trie.

        `last` has the last piece of each prefix: 0 for the empty one and after a letter that is no piece.
        """
        endings, stable = self.endings, self.stable
        last, begins, previous = [0], [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                piece, start = 0, end - 1
                for start in range(end - 1, -1, -1):
                    piece = endings.get(word[start:end])
                    if piece is None:
                        break
                    if piece > 0:
                        pair = last[start] << 32 | piece
                        fits = stable.get(pair)
                        if fits is None:
                            if len(stable) > 1_000_000:
                                stable.clear()
                            fits = stable[pair] = self.follows(last[start], piece)
                        if fits:
                            break
                if not piece:  # a letter that no piece has: its bytes stand for it
                    piece, start = 0, end - 1
                last.append(piece)
                begins.append(start)
            spelled, at = [], len(word)
            while at:
                if last[at]:
                    spelled.append(last[at])
                else:
                    spelled += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
                at = begins[at]
            yield word, spelled[::-1]
            previous = word


class Encoder:
    """A worker's vocabulary and the words that it has encoded, their ids end to end."""

    def __init__(self, model_file: str):
        self.vocabulary = Vocabulary(model_file)
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.sizes, self.flat = array("i"), array("i")

    def places(self, words: list[str]) -> np.ndarray:
        """Where `sizes` lists each word, once missing ones have been encoded."""
        if len(self.index) > MAX_CACHED_WORDS:
            self.clear()
        for word, ids in self.vocabulary.encode_words(set(words) - self.index.keys()):
            self.index[word] = len(self.sizes)
            self.sizes.append(len(ids))
            self.flat.extend(ids)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", to: str = "pieces") -> DataFrame:
    """`docs` with the piece ids of a text column, equal to those of the SentencePiece library.

    A null text has null pieces and an empty one has none. An existing column `to` is replaced.
    `model_file` must be readable under the same path by every worker.
    """
    docs = without(docs, to)
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(model_file)
        for batch in bounded(batches, at):
            texts = [" " + t.replace(MARK, " ") if t else "" for t in batch.column(at).to_pylist()]
            found = [WORD.findall(t) for t in texts]
            places = words.places([w for ws in found for w in ws])
            sizes = np.array(words.sizes, dtype=np.int64)
            each = sizes[places]
            pieces = gather(np.array(words.flat, dtype=np.int32), offsets(sizes)[places], each)
            ends = offsets(each)[offsets(np.array([len(ws) for ws in found]))]
            null = batch.column(at).is_null().to_numpy(zero_copy_only=False)
            column = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pieces), mask=pa.array(null))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, to])

    return docs.mapInArrow(encode, docs.withColumn(to, F.lit(None).cast("array<int>")).schema)


def decode_pieces(docs: DataFrame, model_file: str, pieces: str = "pieces", to: str = "decoded") -> DataFrame:
    """`docs` with the text that piece ids spell, `to` replacing any such column; null stays null."""
    docs = without(docs, to)
    at = docs.columns.index(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file).vocabulary
        spelled = np.frombuffer(b"".join(model.spelling), np.uint8)
        sizes = np.array([len(s) for s in model.spelling], dtype=np.int64)
        starts = offsets(sizes)[:-1]
        for batch in bounded(batches, at):
            ids = batch.column(at).flatten().to_numpy(zero_copy_only=False)
            counts = batch.column(at).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            letters = gather(spelled, starts[ids], sizes[ids])
            ends = offsets(sizes[ids])[offsets(counts)]
            texts = [letters[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            texts = [t[1:] if ok else None for t, ok in zip(texts, batch.column(at).is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])

    return docs.mapInArrow(decode, docs.withColumn(to, F.lit(None).cast("string")).schema)


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text again."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = default_model()
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
