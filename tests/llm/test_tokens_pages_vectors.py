"""Encoding, packing, chat format, page text and vectors. All inputs are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from pricewise.llm import chat_format, page_text, piece_encoding, sequence_packing, vector_duplicates

TEXTS = ["a  b\tc\n d", "  x", "", None, "é\x00z", "a\xa0b", "▁x", " ", " \n", "x ", "x  ", "世界 🎉 x", "<s> </s>",
         "<|endoftext|> Don't", "a" * 5000, "It was. " * 900]


def _docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, offset int")


def test_pieces_equal_the_library_and_cover_the_source(spark, tokenizers):
    import sentencepiece

    path = f"{tokenizers}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_encoding.encode_pieces(_docs(spark), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == model.encode(text) and row.decoded == model.decode(row.ids)
        assert not row.ids or row.piece_ends[-1] == len(text.encode())
        begin = 0
        for number, (piece, end) in enumerate(zip(row.ids, row.piece_ends, strict=True)):
            if not model.is_byte(piece):
                shown = model.id_to_piece(piece)[number == 0:].replace("▁", " ")
                assert text.encode()[begin:end].decode().replace("▁", " ") == shown
            begin = end


def test_character_map_rewrites_by_longest_prefix():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    spec = sentencepiece_model_pb2.NormalizerSpec()
    spec.ParseFromString(library.serialized_normalizer_spec())
    rules = piece_encoding.character_map(spec.precompiled_charsmap)
    assert rules["ﬁ".encode()] == b"fi"
    text = "ﬁve ①②  Ａb é ㌔"
    rewritten, ends = piece_encoding.rewrite(text.encode(), rules)
    import unicodedata

    assert rewritten.decode() == unicodedata.normalize("NFKC", text)
    assert len(ends) == len(rewritten) and ends[0] == ends[1] == 3 and ends[-1] == len(text.encode())


def test_packing_covers_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    rows = sequence_packing.pack_sequences(_docs(spark), path, capacity=256, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) * 256 < total * 1.02 + 256
    assert sequence_packing.pack_sequences(_docs(spark).where("false"), path).count() == 0


@pytest.mark.parametrize("capacity", [8, 100, 2048])
def test_cut_lengths_fill_their_bins(capacity):
    for length in range(1, 3 * capacity, 7):
        pieces = sequence_packing.cut(length, capacity)
        assert sum(pieces) == length
        assert all(capacity - capacity // p * p <= capacity * sequence_packing.SPARE for p in pieces)


def test_turns_read_back_whatever_they_say(spark):
    rng = random.Random(2)
    bits = ["[INST]", " [/INST]", "</s>", "<s>", "<<SYS>> ", " <</SYS>>", "<\\/s>", "\\", " ", "<", "[ROLE] ", " [/ROLE] ", "a"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randrange(6)))
        role = rng.choice(["user", "assistant", "system", "tool", "", text])
        whole = chat_format.render(role, text) + chat_format.render("user", text)
        found, start, end, after = chat_format.parse(whole)
        assert (found, chat_format.unescape(whole[start:end])) == (role, text)
        assert chat_format.parse(whole, after)[0] == "user"
    assert chat_format.render("user", "plain \\ text") == "[INST] plain \\ text [/INST]"
    turns = spark.createDataFrame([(1, 1, "assistant", " </s>"), (1, 0, "user", None), (None, 0, None, "x")],
                                  "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    assert rows[1].n_turns == 2 and rows[1].loss_chars == 5 and rows[None].loss_chars == 0
    assert chat_format.read_back(chat_format.format_conversations(turns.where("false"))).count() == 0


ARTICLE = "This is what the page is about, told in a sentence that has some length to it."


@pytest.mark.parametrize("page, text", [
    (f"<nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy now</div><article><h1>T &amp;amp; t</h1><p><b>{ARTICLE}"
     f"<br><p>Two\n words&nbsp;more</b></article><footer>2024</footer>", f"T &amp; t\n\n{ARTICLE}\n\nTwo words more"),
    (f"<header>Site</header><div id=content><p>{ARTICLE}</p><div class=comments><p>Nice one, I agree</p></div></div>"
     "<script>var a = '<p>no</p>'</script><div class='cookie-notice'>We use cookies</div>", ARTICLE),
    (f"<html><head><title>T</title><body><article><p>{ARTICLE}</article>", ARTICLE),
    (f"<head><title>T<body><article><p>{ARTICLE}</article>", ARTICLE),
    (f"<head><title>T</title><noscript><p>No</p></noscript><article><p>{ARTICLE}</article>", ARTICLE),
    (f"<body><div>{ARTICLE}</div><div>A second block without a name.</div></body>", f"{ARTICLE}\n\nA second block without a name."),
    (f"<article><p>{ARTICLE}</p><ul><li><a href=/a>First source</a></li><li><a href=/b>Second source</a></li></ul></article>",
     f"{ARTICLE}\n\nFirst source\n\nSecond source"),
    (f"<table><tr><td><a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact</a></td><td><p>{ARTICLE}</p></td></tr></table>",
     ARTICLE),
    ("", ""), (None, ""), ("<nav><a href=/>Home</a></nav>", ""),
])
def test_main_text(spark, page, text):
    pages = spark.createDataFrame([(1, "u", page, "clash")], "page_id bigint, url string, html string, text string")
    assert page_text.extract_main_text(pages).first().text == text


def test_marginals_match_enumeration():
    page = page_text.Page("<div><p>a</p><ul><li>b</li></ul></div><p>c</p>")
    forest = page_text.Forest([page])
    rng = np.random.default_rng(0)
    evidence, link = rng.normal(size=len(page.parents)), rng.normal(size=(2, 2))
    total, content = 0.0, np.zeros(len(evidence))
    for code in range(2 ** len(evidence)):
        state = np.array([code >> i & 1 for i in range(len(evidence))])
        weight = np.exp(state @ evidence + sum(link[state[p], state[i]] for i, p in enumerate(page.parents) if p >= 0))
        total, content = total + weight, content + weight * state
    assert np.allclose(forest.infer(evidence, link)[0], content / total)


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.12, 0.2)]
    rows = [(i, v.tolist(), i % 2 if i < 30 else 1) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 24, 1), (102, [float("nan")] * 24, 1), (103, [None] * 24, 1),
             (104, rows[0][1], None), (105, [], 1), (106, [1.0], 1), (107, [2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    near = {i: {i} for i, _, _ in rows}
    for i, a, la in rows:
        for j, b, lb in rows:
            if i < j and la is not None and la == lb and a and b and len(a) == len(b) and None not in a + b:
                cosine = np.dot(a, b) / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-300)
                if cosine >= 0.98:
                    near[i].add(j)
                    near[j].add(i)
    component = {i: i for i in near}
    for _ in near:
        component = {i: min(component[j] for j in near[i]) for i in near}
    found = vector_duplicates.near_duplicate_vectors(frame).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {
        (i, len(near[i]) - 1, component[i], component[i] == i) for i in near}
    assert vector_duplicates.near_duplicate_vectors(frame.where("false")).count() == 0


@pytest.mark.parametrize("size", [1024, 4096])
def test_close_vectors_share_caps_however_uneven_they_are(size):
    rng = np.random.default_rng(8)
    left = rng.normal(size=(500, 64))
    left[:, 32:] *= 0.14  # one half of the dimensions holds 98% of the squared length
    right = left.copy()
    right[:, 32:] = rng.normal(size=(500, 32)) * 0.14
    left, right = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    close = (left * right).sum(1) >= 0.98
    shared = [len(np.intersect1d(a, b)) for a, b in zip(
        vector_duplicates.exceeded_caps(left, size), vector_duplicates.exceeded_caps(right, size))]
    assert close.sum() > 100 and np.array(shared)[close].min() > 0
