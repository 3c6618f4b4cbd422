"""Tokenizer files of byte-level vocabularies, whose printable characters each stand for one byte."""

from __future__ import annotations

import json


def token_ranks(path: str, word_end: bytes = b"") -> dict[bytes, int]:
    """Every token's bytes and id, without special tokens. The file's word-end mark, if it has one, becomes ``word_end``."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    special = {t["content"] for t in described["added_tokens"]}
    mark = described["model"].get("end_of_word_suffix")
    found = {}
    for token, i in described["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix(mark) if mark else token
            found[bytes(byte[c] for c in body) + (word_end if body != token else b"")] = i
    return found
