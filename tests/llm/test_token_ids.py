"""Token ids of text pieces equal the tokenizer's own, without its slow way for plain words."""

import os
import struct

from riderisk.llm.packing import _PIECE, _Ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Counting:
    """The tokenizer, noting what it encodes in full."""

    def __init__(self, tokenizer):
        self.tokenizer, self.seen = tokenizer, []

    def encode(self, text, **options):
        self.seen.append(text)
        return self.tokenizer.encode(text, **options)


def test_plain_words_skip_the_full_encoder():
    with open(TOKENIZER, encoding="utf-8") as f:
        ids = _Ids(f.read())
    ids.tokenizer = full = Counting(ids.tokenizer)
    text = "Plain wörds, don't 'tis 中文 x² 12a  two\n\n spaces.\tıß <|endoftext|> end. "
    found = b"".join(map(ids.__getitem__, _PIECE.findall(text)))
    assert not {"Plain", " wörds", " 中文", " spaces", " end"} & set(full.seen) and " don't" in full.seen
    want = full.tokenizer.encode(text, add_special_tokens=False).ids
    assert found == struct.pack(f"<{len(want)}I", *want)
