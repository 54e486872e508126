import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from churnkit.llm.byte_bpe import SPLIT_PATTERN, TreeCodec, decode_documents, encode_documents, read_ranks
from churnkit.llm.packing import pack_documents, pack_pieces, plan_packs
from churnkit.llm.token_counts import TokenCounter, count_tokens
from churnkit.llm.tokenizers_json import document_encoder

BITS = ["a", "b", " ", "  ", "\n", "'", "'s", "re", "1", "9", "é", "漢", "\x1c", "\xa0", "　", "!", "…", "\t",
        "the ", " ing", "😀", "▁", "<s>", "</s>", "<unk>", "<|endoftext|>", "aaaa", "   ", "\x00"]
ODD_ROWS = [(1, None), (2, ""), (3, " "), (3, " "), (4, "plain words"), (5, "x" * 30_000), (6, "a b\n" * 20_000), (None, "no id")]


def odd_texts(count, seed):
    """Made-up texts of pieces that splitting and merging treat in different ways."""
    rng = random.Random(seed)
    return ["".join(rng.choice(BITS) for _ in range(rng.randrange(50))) for _ in range(count)]


def test_tree_encoding_equals_encoding_at_once(rank_file):
    ranks = read_ranks(rank_file)
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = TreeCodec(ranks, part=5, window=4)
    for text in odd_texts(3000, 1) + ["ab" * 500, " " * 300, "\n" * 300 + "x"]:
        ids = codec.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_windows_stay_short_without_white_space(rank_file):
    # Made-up Chinese text: punctuation is all that parts it.
    codec = TreeCodec(read_ranks(rank_file))
    rng = random.Random(5)
    text = "".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randrange(3, 20))) + rng.choice("，。！") for _ in range(3000))
    plain, read = codec._short, []
    codec._short = lambda part: read.append(len(part)) or plain(part)
    assert codec.encode(text).tolist() == plain(text)
    assert sum(read) < 2 * len(text)


def test_documents_survive_the_round_trip(documents, rank_file):
    encoded = encode_documents(documents(ODD_ROWS), rank_file)
    rows = decode_documents(encoded, rank_file).collect()
    assert sorted((r.decoded.decode() for r in rows)) == sorted(t or "" for _, t in ODD_ROWS)
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert encode_documents(documents([]), rank_file).count() == 0


def test_counts_equal_the_library(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    texts = odd_texts(3000, 2) + ["", None, *(" " * k for k in range(1, 20)), *("a" * k for k in range(1, 40))]
    assert TokenCounter(piece_model).count(texts) == [len(library.encode(t or "")) for t in texts]


def test_counts_of_documents(documents, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    rows = count_tokens(documents(ODD_ROWS), piece_model, limit=100).collect()
    expected = sorted((len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for _, t in ODD_ROWS)
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == expected


def test_fast_encoder_equals_the_tokenizers_library(json_tokenizer):
    library = Tokenizer.from_buffer(json_tokenizer)
    encode = document_encoder(json_tokenizer)
    for text in odd_texts(3000, 3):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_run_through_their_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        content = f.read()
    assert document_encoder(content)("Some words").tolist() == Tokenizer.from_buffer(content).encode(
        "Some words", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plans_place_every_piece_without_overlap(seed):
    rng = random.Random(seed)
    histogram = {n: rng.randrange(1, 60) for n in rng.sample(range(1, 65), 30)}
    slots = plan_packs(histogram, 64)
    used = {}
    for k, (length, first_rank, sequence, offset) in enumerate(slots):
        more = k + 1 < len(slots) and slots[k + 1][0] == length
        count = (slots[k + 1][1] if more else histogram[length]) - first_rank
        for s in range(sequence, sequence + count):
            used.setdefault(s, []).append((offset, offset + length))
    assert sum(len(v) for v in used.values()) == sum(histogram.values())
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_packed_documents_hold_every_id_once(documents, json_tokenizer):
    library = Tokenizer.from_buffer(json_tokenizer)
    rows = [r for r in ODD_ROWS if r[0] != 3] + [(k, "some words " * (k % 40)) for k in range(100, 300)]
    packed = pack_documents(documents(rows), json_tokenizer).toPandas()
    for doc_id, text in rows:
        own = packed[packed.doc_id.isna() if doc_id is None else packed.doc_id == doc_id].sort_values("start")
        expected = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(own.ids) == expected
    ends = packed.sort_values(["sequence_id", "offset"]).assign(end=packed.offset + packed.length)
    assert (ends.groupby("sequence_id").end.shift(fill_value=0) == ends.offset).all()
    assert ends.end.max() <= 2048
    assert zlib.crc32(packed.ids.iloc[0]) >= 0
    assert packed.length.sum() / (packed.sequence_id.nunique() * 2048) > 0.95


def test_packing_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, start long, length long")
    assert pack_pieces(none).count() == 0


def test_other_columns_of_pieces_are_passed_on(spark):
    names = ["rank", "share", "ahead", "place", "shares", "piece", "offset"]
    pieces = spark.createDataFrame([(k, 0, 700, *[k + 77] * 7) for k in range(5)],
                                   "doc_id long, start long, length long, " + ", ".join(f"{n} long" for n in names))
    packed = pack_pieces(pieces)
    assert packed.columns == ["doc_id", "start", "length", *names[:-1], "sequence_id", "offset"]
    rows = packed.collect()
    assert all(r[n] == r.doc_id + 77 for r in rows for n in names[:-1])
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5 and {r.offset for r in rows} == {0, 700}
