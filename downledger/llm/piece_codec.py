"""SentencePiece encoding and decoding with a byte-pair model.

A byte-pair encoding has two useful properties.  Every prefix of a text has
one encoding, hence one last piece; and a sequence of pieces is the encoding
of its text exactly when each neighbouring pair is the encoding of its own
text.  So the encoder walks over the text once and stores, for each prefix, the
length of its last piece: among the pieces that end there (found by an
Aho-Corasick automaton), it is the one compatible with the last piece of the
prefix before it.  The ids are then read off backwards.

Where the vocabulary allows it, texts are cut before each run of spaces, since
no piece crosses such a cut; the encodings of short cuts are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache, lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from downledger.llm.texts import with_text_columns

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
#: Cuts up to this length are remembered, this many at a time in each worker.
_SHORT, _REMEMBERED = 48, 600_000
#: Pairs of pieces whose compatibility is remembered in each worker.
_PAIRS = 1 << 17


class PieceCodec:
    """Encoder and decoder of one byte-pair model with byte fallback, without text normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only byte-pair models without text normalisation are supported")
        self.prefix = _SPACE if rules.add_dummy_prefix else ""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end, self.unknown = processor.bos_id(), processor.eos_id(), processor.unk_id()
        merged = {piece.piece: i for i, piece in enumerate(proto.pieces) if piece.type == 1}
        self.ids, self.scores = merged, {text: proto.pieces[i].score for text, i in merged.items()}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.surface = [p.piece.replace(_SPACE, " ").encode() if p.type == 1 else b"" for p in proto.pieces]
        self.surface[self.unknown] = proto.trainer_spec.unk_surface.encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        crossing = any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in merged)
        self.cut = re.compile(r"(?s).+" if crossing else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self.automaton = ahocorasick.Automaton()
        for piece in merged:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = lru_cache(_PAIRS)(lambda left, right: self._merge(left + right) == ([left, right] if left else [right]))
        self.known = _Encodings(self._encode_cut)

    def _merge(self, text: str) -> list[str]:
        """The defining procedure, for texts of at most two pieces: join the best-scored pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _last_pieces(self, text: str) -> list[str | None]:
        """For each prefix of ``text``, the last piece of its encoding; None after a character outside the vocabulary."""
        last: list[str | None] = [""] + [None] * len(text)
        compatible = self.compatible
        for end, piece in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                before = last[start]
                if compatible(text[start - 1] if before is None else before, piece):
                    last[end + 1] = piece
        return last

    def _encode_cut(self, text: str) -> bytes:
        last, at, ids = self._last_pieces(text), len(text), []
        while at:
            piece = last[at]
            if piece is not None:
                ids.append(self.ids[piece])
                at -= len(piece)
                continue
            at -= 1
            if self.byte_ids:
                ids += [self.byte_ids[byte] for byte in reversed(text[at].encode())]
            else:
                ids.append(self.unknown)
        ids.reverse()
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` between the begin and end ids, as unsigned 32-bit integers in machine order."""
        cuts = self.cut.findall(self.prefix + text.replace(" ", _SPACE)) if text else ()
        ends = [array("I", [i]).tobytes() for i in (self.begin, self.end)]
        return b"".join(map(self.known.__getitem__, cuts)).join(ends)

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that form no character become U+FFFD, the added leading space goes."""
        text = b"".join(map(self.surface.__getitem__, array("I", ids))).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class _Encodings(dict):
    """Encodings of short cuts, made when first asked for; emptied when full, which costs only time."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, cut: str) -> bytes:
        ids = self.encode(cut)
        if len(cut) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[cut] = ids
        return ids


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` plus ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``decoded`` (their text).

    A null text is encoded like an empty one: begin and end ids only.  Rows are
    independent of each other, and columns named like an added one are replaced.
    The model file (about half a megabyte) is read here and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts):
        codec = _codec(model.value)
        ids = [codec.encode(text) for text in texts]
        return [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())]

    return with_text_columns(docs, compute, StructType().add("token_ids", "binary").add("decoded", "string"))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids, and digests of ids and decoded text, for every document.

    ``model_path`` defaults to the 32,000-piece model in the folder that
    ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, model_path or default_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_model() -> str:
    """Path of the model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
