"""Encode texts with a SentencePiece model through the ``tokenizers`` library.

The model file is parsed as a protobuf message and its parts are rebuilt:
normaliser, the mark that stands for spaces, scores (unigram) or merges (BPE),
and the fallback to bytes. Where no piece reaches over the start of a word, a
batch's distinct words are encoded once. The result is compared with the
SentencePiece library itself on the first texts of every task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, models

from churnscope.sources.tables import read_table

SPACE = "▁"  # the mark that SentencePiece writes for a space
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6  # piece types of the model format
UNIGRAM, BPE = 1, 2  # model types of the model format
# Texts of each task whose ids are compared with the SentencePiece library, and texts encoded at once.
COMPARED_TEXTS = 5
TEXTS_AT_ONCE = 200
# Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 100_000


def _merges(pieces: list) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best scored result first."""
    scores = {p.piece: p.score for p in pieces if p.type == NORMAL}
    found = [
        (-score, piece[:cut], piece[cut:])
        for piece, score in scores.items()
        for cut in range(1, len(piece))
        if piece[:cut] in scores and piece[cut:] in scores
    ]
    return [(left, right) for _, left, right in sorted(found, key=lambda merge: merge[0])]


class PieceEncoder:
    """Gives the ids and texts of a SentencePiece ``model`` (the file's bytes).

    Models with user-defined pieces are refused: these are cut out of a text
    before anything else, which the rebuilt model would not do.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces, kind = proto.pieces, proto.trainer_spec.model_type
        unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        fallback = proto.trainer_spec.byte_fallback
        if own := [p.piece for p in pieces if p.type == USER_DEFINED]:
            raise ValueError(f"the model has user-defined pieces, such as {own[0]!r}")
        if kind == BPE:
            vocabulary = {p.piece: i for i, p in enumerate(pieces)}
            core = models.BPE(
                vocabulary, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback
            )
        elif kind == UNIGRAM:
            core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
        else:
            raise ValueError(f"model type {kind} is neither unigram nor BPE")
        self.tokenizer, self.rules = Tokenizer(core), proto.normalizer_spec
        # The tokenizers library applies character maps differently, such as to letters with two marks.
        self.characters = SentencePieceNormalizer(model_proto=model) if self.rules.precompiled_charsmap else None
        crossing = any(SPACE in p.piece.lstrip(SPACE) for p in pieces)
        self.words = re.compile(r"(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, bytes] = {}  # ids of a word, four bytes each
        self.surfaces = [self._surface(p, proto.trainer_spec.unk_surface) for p in pieces]

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        """What a piece adds to a decoded text."""
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        return {UNKNOWN: unknown, CONTROL: ""}.get(piece.type, piece.piece.replace(SPACE, " ")).encode("utf-8")

    def normalise(self, text: str) -> str:
        if self.characters:
            return self.characters.Normalize(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        if text and self.rules.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, without begin or end marks."""
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def encode_arrays(self, texts: list[str]) -> list[np.ndarray]:
        """The same as arrays, which are put together without touching single ids."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = [self.words.findall(self.normalise(t)) for t in texts]
        new = list(set().union(*words).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, (array("i", e.ids).tobytes() for e in encoded)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype=np.intc) for w in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.rules.add_dummy_prefix else text


def check_parity(encoder: PieceEncoder, reference: SentencePieceProcessor, texts: list[str]) -> None:
    """Raise if the two libraries disagree on a text."""
    for text, ids, expected in zip(texts, encoder.encode(texts), reference.encode(texts), strict=True):
        if ids != expected or encoder.decode(ids) != reference.decode(expected):
            raise ValueError(f"not what the SentencePiece library gives, in a text that begins {text[:80]!r}")


def _use_threads(threads: int) -> None:
    """Threads of the encoder in this Python worker; has no effect after its first batch."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))


def with_token_ids(
    df: DataFrame, model_file: str, text: str = "text", out: str = "token_ids", round_trip: str = "", threads: int = 0
) -> DataFrame:
    """Add the token ids of the column ``text``, without begin or end marks.

    ``round_trip`` names a further column that tells whether the ids decode to
    the same text again. ``model_file`` is read here and sent to the tasks.
    Each task encodes its batches in ``threads`` threads: by default one for each
    of its cores, and two at least, as cores idle while other tasks wait for
    rows. Null and empty texts give an empty list.
    """
    threads = threads or max(2, int(df.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1")))
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("ids array<int>, same boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        _use_threads(threads)
        encoder, compared = PieceEncoder(model.value), False
        for batch in batches:
            # Answers leave in small portions: lists of ids take far more memory here than texts.
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.iloc[at : at + TEXTS_AT_ONCE].fillna("").tolist()
                if not compared:
                    check_parity(encoder, SentencePieceProcessor(model_proto=model.value), texts[:COMPARED_TEXTS])
                    compared = True
                ids = encoder.encode_arrays(texts)
                same = [not round_trip or encoder.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "same": same})

    own = [c for c in df.columns if c not in (out, round_trip)]
    encoded = df.select(*own, encode(F.col(text)).alias("_encoded"))
    checked = [F.col("_encoded.same").alias(round_trip)] if round_trip else []
    return encoded.select(*own, F.col("_encoded.ids").alias(out), *checked)


def with_decoded_text(df: DataFrame, model_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that the ids in column ``ids`` stand for; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(model.value)
        for lists in batches:
            yield pd.Series([encoder.decode([] if i is None else i) for i in lists], dtype=object)

    return df.withColumn(out, decode(F.col(ids)))


def encoded_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text again."""
    encoded = with_token_ids(documents.select("doc_id", "text"), model_file, round_trip="round_trip")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "round_trip", "token_ids")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded with the 32k-piece model of the tokenizer folder."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_documents(read_table(spark, tables_dir, "documents"), model_file)
