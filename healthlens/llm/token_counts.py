"""Token counts of whole texts by a given tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from healthlens.llm.text import slices

BATCH_BYTES = 1 << 20
KEPT_PIECES = 400_000


def load(path: str):
    """(lengths of a list of strings, may a text be cut at white space?)."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda batch: [len(ids) for ids in model.encode(batch, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def lengths(batch):
        return [len(e) for e in model.encode_batch_fast(batch, add_special_tokens=False)]

    return lengths, _drops_white_space(model, lengths)


def _drops_white_space(model, lengths) -> bool:
    """Whether white space only separates tokens: it makes none itself, changes
    none beside it and is in no added token."""
    if any(re.search(r"\s", t.content) or t.lstrip or t.rstrip or t.single_word for t in model.get_added_tokens_decoder().values()):
        return False
    plain = ["a", "word", "Zebra", "7", "!?", "'s", "é", "ß"]
    alone = lengths(plain)
    spaces = [" ", "\n", "\t", "\r\n", "   "]
    return lengths(spaces) == [0] * len(spaces) and all(
        lengths([f"{s}{a}{s}{b}{s}" for a in plain for b in plain]) == [x + y for x in alone for y in alone] for s in spaces
    )


def balanced(pieces: list[bytes], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The pieces in batches of about equal bytes."""
    total = sum(map(len, pieces))
    share = total / max(1, -(-total // limit))
    held, size = [], 0
    for piece in pieces:
        held.append(piece.decode())
        size += len(piece)
        if size >= share:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each whole text; 0 for a null or empty one.

    `tokenizer_path` names a file that every executor has: .json for the
    tokenizers library, .model for sentencepiece.  No tokens are added, cut or
    padded, and special strings in a text count as the library reads them.
    Only lengths are kept.

    Where the tokenizer drops white space, texts are cut there: the pieces'
    lengths add up to the text's.  Long texts then need no long encoding, and a
    piece that comes again, as most words do, is encoded once.  Other
    tokenizers get whole texts.
    """

    @arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, cut = load(tokenizer_path)
        known: dict[bytes, int] = {}
        for column in batches:
            counts: list[int] = []
            for part in slices(column):
                if not cut:
                    for batch in balanced(part):
                        counts += lengths(batch)
                    continue
                split = [text.split() for text in part]
                if len(known) > KEPT_PIECES:
                    known.clear()
                new = list(set().union(*split).difference(known))
                encoded = [n for batch in balanced(new) for n in lengths(batch)]
                known.update(zip(new, encoded))
                counts += [sum(map(known.__getitem__, pieces)) for pieces in split]
            yield pa.array(np.array(counts, np.int64))

    return counted(text)
