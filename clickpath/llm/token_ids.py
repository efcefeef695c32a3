"""Token ids of whole texts, by a published tokenizer file.

Words repeat far more often than texts do.  A text is cut at places that no token
crosses (before a word's leading space, a stop or a line break); each distinct
piece is encoded once per worker and a text's ids are joined from its pieces.
A plain word goes straight to the tokenizer's model, in the form in which the
tokenizer itself would hand it over.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickpath.llm.frames import held

# Latin letters but for the dotted capital I, which lower-cases to two characters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
# A Latin word with the space before it; stops and signs; a single line break.  Anything
# else runs on to the next single space between two words.
_PIECE = re.compile(rf" ?[{_LETTERS}]+(?=[ .,;:!?#$%&*\n]|\Z)|[.,;:!?#$%&*]+(?=[ \n]|\Z)|\n(?=\S)"
                    r"|(?s:.+?)(?:(?<=\S)(?= \S)|\Z)")
_WORD = re.compile(rf" ?[{_LETTERS}]+")
_MEMO_PIECES = 300_000


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_form(tokenizer: Tokenizer) -> Callable[[str], str] | None:
    """How a Latin word, with a space before it or not, reaches the tokenizer's model; None if that is not by one of the usual forms.

    These are the word's bytes as byte-level characters, with or without the space, lower-cased or not.
    """
    if not tokenizer.pre_tokenizer or any(_WORD.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return None
    characters = {byte: c for c, byte in byte_level_alphabet().items()}

    def form(word: str, bare: bool, lower: bool) -> str:
        word = word.lstrip(" ") if bare else word
        return (word.lower() if lower else word).encode().decode("latin-1").translate(characters)

    def handed_over(text: str) -> list[str]:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    every = "".join(c for c in map(chr, range(0x250)) if _WORD.fullmatch(c))
    for bare, lower in ((False, False), (False, True), (True, False), (True, True)):
        if all(handed_over(text) == [form(text, bare, lower)] for text in (every, " " + every)):
            return lambda word: form(word, bare, lower)
    return None


class TokenEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    As a dict, it holds the packed ids of the first ``memo_pieces`` pieces met: the early ones are the frequent ones.
    """

    def __init__(self, definition: str, memo_pieces: int = _MEMO_PIECES):
        self.tokenizer, self.memo_pieces = Tokenizer.from_str(definition), memo_pieces
        self.model, self.form = self.tokenizer.model, word_form(self.tokenizer)

    def __missing__(self, piece: str) -> bytes:
        if self.form and _WORD.fullmatch(piece):
            ids = [token.id for token in self.model.tokenize(self.form(piece))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(self) < self.memo_pieces:
            self[piece] = packed
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed bytes; an empty text has none."""
        return [b"".join(map(self.__getitem__, _PIECE.findall(text))) for text in texts]


def worker_encoder(definition: str) -> TokenEncoder:
    """This Python worker's encoder for a tokenizer definition; later tasks reuse what it remembers."""
    return held(("encoder", hash(definition)), lambda: TokenEncoder(definition))


def shared_definition(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file's content as a broadcast; such files have a few megabytes at any corpus size."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
