"""Fast tokenizing of whole texts, word by word."""

from __future__ import annotations

import os

import numpy as np

LATIN_END = 0x250  # the Latin letters that have one code point each end here


class WordEncoder(dict):
    """Token ids by word, for the lower-casing byte-level vocabulary with word ends.

    That tokenizer never joins words across white space, and natural text repeats
    its words. So each distinct word is encoded once and remembered: keys are
    UTF-8 words, values their ids as little-endian unsigned 32-bit integers. The
    memory is emptied when it holds ``most`` words; that changes the speed, never
    the result.

    Plain Latin words, which may end in full stops and commas, go straight to the
    tokenizer's merge model, as its general rules would only lower-case them and
    split the tail off. Every other word goes through the whole tokenizer.
    """

    def __init__(self, path: str, most: int = 800_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.merge = self.tokenizer.model.tokenize
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(LATIN_END) if chr(i).isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,")
        text = stem.decode()
        if text.isalpha() and ord(max(text)) < LATIN_END and "İ" not in text:
            if len(stem) < len(word):
                found = self[stem] + self[word[len(stem):]]
            else:
                found = b"".join([self.ids[t.id] for t in self.merge(text.lower().translate(self.letters))])
        else:
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = found
        return found

    def encode_text(self, text: bytes) -> bytes:
        """The ids of a whole text, given as UTF-8."""
        return b"".join(map(self.__getitem__, text.split()))
