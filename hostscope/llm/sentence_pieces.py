"""Encode texts into SentencePiece ids and decode them again.

An Aho-Corasick automaton over all pieces reads a text once.  At every
position it follows its output links through the pieces that end there, and
the best way to reach the position is kept.  For a unigram model the best way
has the highest sum of scores.  A BPE model ranks merges, not sums: there the
last piece of every prefix is the one that stays apart from the piece before
it when the two are merged on their own, which gives exactly the pieces that
merging the whole text would give.

Pieces never continue after a space, so each worker remembers the ids of the
words it has seen.  Characters without a piece become byte pieces, or one
unknown piece a stretch where the model has none.  The model's file says which
kind it is and how texts are normalised first; decoding gives the normalised text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hostscope.llm.tables import documents

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
CACHE_WORDS = 500_000
MAX_WORD = 64
# Texts encoded at a time; bounds a worker's memory beside its caches.
BATCH_ROWS = 256
NO_PIECE = -1


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check_supported(path: str, settings: ModelProto) -> None:
    """Raise ValueError for a model whose ids this module would not get right."""
    rules, kind = settings.normalizer_spec, settings.trainer_spec.model_type
    if kind not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path}: only unigram and BPE models are supported")
    if not (rules.add_dummy_prefix and rules.escape_whitespaces) or settings.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path}: models must mark the space before every word")
    if not any(p.type == p.BYTE or p.piece == SPACE for p in settings.pieces):
        raise ValueError(f"{path}: the model needs a piece for the space")
    if any(p.type == p.USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in settings.pieces):
        raise ValueError(f"{path}: pieces of the user's own and pieces over several words are not supported")


class Pieces(dict):
    """Word (without its leading space) -> ids as 32-bit integers, filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        settings = ModelProto.FromString(model.serialized_model_proto())
        check_supported(path, settings)
        self.unigram = settings.trainer_spec.model_type == TrainerSpec.UNIGRAM
        rules = settings.normalizer_spec
        self.normalize = model.normalize if rules.precompiled_charsmap or rules.remove_extra_whitespaces else None
        self.text = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        self.id = {self.text[i]: i for i in plain}
        self.byte = {int(self.text[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        # What a unigram model charges for a character without a piece: 10 less than its worst score.
        self.unknown_score = min(self.score.values(), default=0.0) - 10
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.text[i], (len(self.text[i]), i))
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        # Marks that no piece joins to a letter before them; they can be cut off words, unless unknown pieces could join.
        joined = {b for t in self.id for a, b in zip(t, t[1:]) if a.isalpha()}
        self.marks = "".join(c for c in ".,;:!?%$&*#|" if c not in joined and self.byte)
        self.breaks = any("\n" in t for t in self.id)
        self.tails: dict[str, bytes] = {}
        self.bytes_of = [bytes([int(t[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                         else t.replace(SPACE, " ").encode() for i, t in zip(ids, self.text)]

    def merged(self, text: str) -> list[str]:
        """Merge a short text by rank: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def stay_apart(self, before: int, piece: int) -> bool:
        """Whether merging the two pieces' text gives these two pieces again."""
        key = (before, piece)
        if key not in self.apart:
            if len(self.apart) > CACHE_WORDS:
                self.apart.clear()
            parts = [self.text[i] for i in key if i != NO_PIECE]
            self.apart[key] = self.merged("".join(parts)) == parts
        return self.apart[key]

    def best_path(self, text: str) -> list[int]:
        """The ids of one word, from the best last piece of every prefix."""
        size = len(text)
        last: list[tuple[int, int] | None] = [None] * (size + 1)  # (start, piece) by end
        total = [0.0] + [-np.inf] * size

        def settle(end: int) -> None:
            if last[end] is None or (self.unigram and text[end - 1] not in self.score
                                     and total[end - 1] + self.unknown_score > total[end]):
                last[end], total[end] = (end - 1, NO_PIECE), total[end - 1] + self.unknown_score

        done = 0
        for at, (length, piece) in self.automaton.iter(text):
            end = at + 1
            while done < at:  # every position before this one is settled
                done += 1
                if last[done] is None or self.unigram:
                    settle(done)
            start = end - length
            if self.unigram:
                if total[start] + self.score[self.text[piece]] > total[end]:
                    last[end], total[end] = (start, piece), total[start] + self.score[self.text[piece]]
            elif last[end] is None and self.stay_apart(last[start][1] if start else NO_PIECE, piece):
                last[end] = (start, piece)
        while done < size:
            done += 1
            if last[done] is None or self.unigram:
                settle(done)
        ids: list[int] = []
        end = size
        while end:
            start, piece = last[end]
            if piece != NO_PIECE:
                ids.append(piece)
            elif self.byte:
                ids += [self.byte.get(b, self.unknown) for b in reversed(text[start:end].encode("utf-8", "replace"))]
            elif end == size or ids[-1] != self.unknown:
                ids.append(self.unknown)
            end = start
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.marks)
        if letters != word and letters.isalpha():
            tail = word[len(letters):]
            if tail not in self.tails:
                self.tails[tail] = array("i", self.best_path(tail)).tobytes()
            ids = self[word] = self[letters] + self.tails[tail]
            return ids
        first, line, rest = word.partition("\n")
        if line and self.byte and not self.breaks:
            # No piece holds a line break, so the parts around it are independent.
            ids = self[first] + b"".join(array("i", self.best_path("\n" + x)).tobytes() for x in rest.split("\n"))
        else:
            ids = array("i", self.best_path(SPACE + word)).tobytes()
        if len(word) <= MAX_WORD:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return b""
        if len(self) > CACHE_WORDS:
            self.clear()
        if self.normalize:
            text = self.normalize(text)[1:].replace(SPACE, " ")
            if not text:
                return b""
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            marked = SPACE + text.replace(" ", SPACE)
            return b"".join(array("i", self.best_path(w)).tobytes() for w in WORDS.findall(marked))
        return b"".join(map(self.__getitem__, text.split(" ")))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


_LOADED: dict[str, Pieces] = {}


def load(path: str) -> Pieces:
    """The worker's shared model and word cache for one file."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def encode(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text).  Null and empty texts have no ids.

    With ``decoded``, column ``text`` is what the ids decode to.  It comes from
    the worker that encoded them, so ids need no second pass through Python.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for b in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            parts = [pieces.encode(t.as_py() or "") for t in b.column(1)]
            offsets = np.cumsum([0] + [len(p) // 4 for p in parts]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))
            columns = {"doc_id": b.column(0), "ids": ids}
            if decoded:
                columns["text"] = pa.array([pieces.decode(array("i", p)) for p in parts], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + (", text string" if decoded else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, decoded from column ``ids``."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = load(model)
        for b in batches:
            yield b.map(lambda ids: pieces.decode(ids.tolist()))

    return encoded.withColumn("text", run("ids"))


def encode_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Ids of every document, with the length and checksum of the text decoded from them."""
    path = model or default_model()
    return encode(documents(spark, sf_dir), path, decoded=True).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), F.length("text").cast("long").alias("decoded_chars"),
        F.crc32(F.encode("text", "utf-8")).alias("decoded_crc32"))
