"""Fast encoding by tokenizer files in JSON form."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern that byte-level pre-tokenisation applies.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def document_encoder(tokenizer: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, without added special tokens.

    Special strings within a text get their special ids, as is the default of the
    tokenizers library.  A plain byte-level BPE runs through tiktoken, which gives the
    same ids in half the time; any other kind runs through the tokenizers library.
    """
    spec = json.loads(tokenizer)
    if (ranks := _merge_ranks(spec)) is not None:
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        fast = tiktoken.Encoding("json", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    whole = Tokenizer.from_buffer(tokenizer)
    return lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Byte strings and their ids, if ids in order are the order of the merges."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer") and not model.get("dropout")
             and not model.get("ignore_merges") and not model.get("continuing_subword_prefix")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not plain:
        return None
    letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    return {bytes(letters[c] for c in token): k for token, k in model["vocab"].items() if token not in special}
