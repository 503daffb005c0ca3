"""Text operators against brute force, round trips and held-out rows.

All texts, pages and messages here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import struct
from array import array
from collections import defaultdict

import numpy as np
import pytest
import xxhash
import zstandard
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from hostscope.llm import (
    fingerprints, main_text, near_duplicates, packing, quality, quotations, sentence_pieces, toxicity, warc, word_pieces,
)
from hostscope.llm import top_k as top_k_search
from hostscope.llm.components import components
from hostscope.llm.tables import held_out, labels
from hostscope.llm.top_k import search, top_k
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " ", "a", "one two", "x" * 5000, "Hello  world\n\n x ", "ﬁ①é é ß 漢字 ▁ <s>", "don't stop!!! 12,5%",
             "tab\tand\r\nbreaks", "word " * 3000]


def docs_of(spark, texts):
    return spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(150)]


def test_chunked_token_ids_equal_the_tokenizers():
    path = word_pieces.default_tokenizer()
    whole, cached = Tokenizer.from_file(path), word_pieces.ChunkIds(path)
    for text in ODD_TEXTS[1:]:
        assert array("I", cached.encode(text)).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once_without_gaps(spark):
    rows = packing.pack_corpus(docs_of(spark, ODD_TEXTS)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(range(len(ODD_TEXTS)))
    for pieces in by_doc.values():
        pieces.sort(key=lambda r: r.piece)
        assert all(p.length == 2048 for p in pieces[:-1])
        assert [p.start for p in pieces] == [2048 * p.piece for p in pieces]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_corpus(docs_of(spark, [])).count() == 0


def test_sequence_ids_stay_distinct_in_large_groups(spark):
    pieces = spark.range(66_020).selectExpr("id as doc_id", "0 as piece", "0L as start", "2000L as length", "0L as ids_crc32",
                                            "if(id < 66000, 0L, 1L) as pack_group")
    assert packing.pack_round(pieces, 0, 2048).select("sequence_id").distinct().count() == 66_020


def test_only_sequences_that_can_be_saved_are_packed_again(spark, monkeypatch):
    pack, packed = packing.pack_round, []
    monkeypatch.setattr(packing, "pack_round", lambda pieces, *more: packed.append(pieces.count()) or pack(pieces, *more))
    pieces = spark.range(20_001).selectExpr("id as doc_id", "0 as piece", "0L as start", "700 + id % 201 as length", "id as ids_crc32")
    assert packing.pack_pieces(pieces).select("sequence_id").distinct().count() == 10_001
    assert packed[0] == 20_001 and sum(packed[1:]) < 100


def test_best_fit_meets_its_bound_and_the_bound_holds():
    assert packing.lower_bound(np.array([6, 6, 6, 4, 4, 4]), 10) == 3
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3
    assert packing.lower_bound(np.array([4] * 9), 10) == 5
    for seed in range(30):
        sizes = np.random.default_rng(seed).integers(1, 101, 200)
        assert packing.lower_bound(sizes, 100) <= len(packing.best_fit_decreasing(sizes, 100)[2])


def test_fingerprints_of_edited_texts(spark):
    texts = [t or "" for t in ODD_TEXTS]
    rows = {r.doc_id: r for r in fingerprints.compare_edits(docs_of(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        half, following = len(text) // 2, texts[n - 1]
        edited = text[:len(text) - half] + following[:half]
        assert (rows[n].n_chars, rows[n].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[n].near_edited <= 1 and 0 <= rows[n].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint == ""
    assert fingerprints.compare_edits(docs_of(spark, [])).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark, random_texts):
    rows = fingerprints.compare_edits(docs_of(spark, [t for t in random_texts if len(t) > 100])).collect()
    assert all(r.near_edited > 0.2 > r.near_next for r in rows)


def test_long_texts_keep_all_anchors_and_their_order(spark):
    words = [f"w{n}" for n in range(40_000)]
    a, b = words[:20_000], words[20_000:]
    others = {"passage": b[:7000] + a[5000:5600] + b[7600:], "paragraph": a[:9000] + b[:100] + a[9100:], "moved": a[10_000:] + a[:10_000],
              "same": a, "other": b}
    rows = spark.createDataFrame([(k, " ".join(a), " ".join(t)) for k, t in others.items()], "k string, a string, b string")
    found = rows.select("k", *(fingerprints.anchors(F.col(c)).alias(c) for c in "ab"))
    got = {r.k: r for r in found.select("*", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert 0.02 < got["passage"].near < 0.04 and 0.99 < got["paragraph"].near < 1
    assert 0.99 < got["moved"].near < 1 == got["same"].near and got["other"].near == 0
    assert got["same"].a == plain_anchors(a)


def plain_anchors(words, run=8):
    """Anchors worked out one by one: 32 bits of hash above 32 bits of position."""
    hashes = [(1 << 63) - 1] * (run - 1)
    hashes += [int.from_bytes(xxhash.xxh64(w.encode(), seed=42).digest(), "big", signed=True) for w in words]
    found = []
    for at in range(len(words)):
        window, seed = hashes[at:at + run], 42
        if min(window) in (window[0], window[-1]):
            for h in window:
                seed = xxhash.xxh64(struct.pack("<q", h), seed=seed).intdigest()
            found.append(struct.unpack("<q", struct.pack("<Q", (seed % (1 << 32) << 32) + at))[0])
    return found


@pytest.mark.parametrize("text, words", [
    ("One  two,\n three\tfour", ["One", "two,", "three", "four"]), ("書く。word かな né", ["書", "く", "。", "word", "か", "な", "né"]),
    ("ไทย a", ["ไ", "ท", "ย", "a"]), ("𠀀𠀁", ["𠀀", "𠀁"]), ("ab" + "c" * 32 + " d", ["a", "b", "c" * 32, "d"]), ("é" * 33, ["é", "é" * 32]),
    (" \n", []), ("", [])])
def test_anchors_equal_the_plain_version(spark, text, words):
    assert spark.range(1).select(fingerprints.anchors(F.lit(text)).alias("a")).first().a == plain_anchors(words)


def test_texts_without_spaces_keep_what_an_edit_leaves(spark):
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(low, high)) for _ in range(600)) for low, high in
             [(0x4E00, 0x9F00), (0x0E01, 0x0E2E), (0x3042, 0x3093), (97, 122)] for _ in range(5)]
    for r in fingerprints.compare_edits(docs_of(spark, texts)).collect():
        assert 0.35 < r.near_edited < 0.65 and r.near_next < 0.1
        assert len(r.fingerprint) < 5 * r.n_chars


@pytest.mark.parametrize("stretches", [1, 3, 1024])
def test_the_next_row_is_found_across_buckets(spark, monkeypatch, stretches):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 2)
    monkeypatch.setattr(fingerprints, "STRETCHES", stretches)
    ids = sorted(random.Random(6).sample(range(-500, 10 ** 6), 300)) + [10 ** 12]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, name string")
    got = {r.id: r.next_name for r in fingerprints.with_next(rows, "id", ["name"]).collect()}
    assert got == {i: str(ids[n - 1]) for n, i in enumerate(ids)}


def test_pieces_equal_the_librarys_and_decode_to_the_text(spark):
    path = sentence_pieces.default_model()
    library, own = SentencePieceProcessor(model_file=path), sentence_pieces.Pieces(path)
    for text in ODD_TEXTS[1:]:
        ids = array("i", own.encode(text)).tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == text.replace("▁", " ")
    docs = docs_of(spark, ODD_TEXTS)
    in_two_passes = sentence_pieces.decode(sentence_pieces.encode(docs, path), path)
    for rows in (in_two_passes.collect(), sentence_pieces.encode(docs, path, decoded=True).collect()):
        assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == [(t or "").replace("▁", " ") for t in ODD_TEXTS]


def unigram_model(path, texts, rules, bytes_too):
    """Write a small model with made-up scores, without training one."""
    rng, model = random.Random(8), ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = bytes_too
    model.normalizer_spec.CopyFrom(ModelProto.FromString(SentencePieceNormalizer(rule_name=rules).serialized_model_proto()).normalizer_spec)
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = rules != "identity"
    words = ["▁" + w for t in texts for w in t.split()]
    parts = {w[a:a + rng.randint(1, 5)] for w in words for a in range(len(w))} | set("▁abcdefg")
    for text, kind in [("<unk>", 2), ("<s>", 3), ("</s>", 3)] + [(f"<0x{b:02X}>", 6) for b in range(256) if bytes_too]:
        model.pieces.add(piece=text, score=0, type=kind)
    for text in sorted(parts):
        model.pieces.add(piece=text, score=-rng.uniform(2, 12))
    with open(path, "wb") as f:
        f.write(model.SerializeToString())


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
@pytest.mark.parametrize("bytes_too", [True, False])
def test_unigram_ids_equal_the_librarys(workdir, random_texts, rules, bytes_too):
    path = f"{workdir}/unigram.model"
    unigram_model(path, random_texts[:40], rules, bytes_too)
    library, own = SentencePieceProcessor(model_file=path), sentence_pieces.Pieces(path)
    for text in random_texts + ["ａｂｃ　ｄｅ", " a  b ", "zzz abz zab 漢字 h", "abc, def!? xyz.", "  ", "ﬁ①é", "a\nb\n", ""]:
        assert array("i", own.encode(text)).tolist() == library.encode(text), text


def test_models_of_other_kinds_are_refused(workdir):
    model = ModelProto.FromString(SentencePieceProcessor(model_file=sentence_pieces.default_model()).serialized_model_proto())
    model.trainer_spec.model_type = TrainerSpec.CHAR
    with pytest.raises(ValueError, match="only unigram and BPE"):
        sentence_pieces.check_supported("x", model)


@pytest.mark.parametrize("largest", [20, 3000, 10 ** 7])
def test_top_k_search_equals_brute_force(largest):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-largest, largest + 1, (3000, 40))
    vectors[100:120] = vectors[100]  # ties
    ids = rng.permutation(10_000)[:3000]
    rows, found, scores = search(vectors[90:130], ids[90:130], vectors, ids, 7)
    for q in range(40):
        exact = vectors @ vectors[90 + q]
        order = [k for k in np.lexsort((ids, -exact)) if k != 90 + q][:7]
        assert found[rows == q].tolist() == ids[order].tolist()
        assert scores[rows == q].tolist() == exact[order].tolist()


def test_top_k_with_fewer_candidates_than_k(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(vectors, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 11)]


def test_top_k_over_several_blocks_leaves_out_unusable_vectors(spark, workdir, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 5)
    monkeypatch.setattr(top_k_search, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(8)
    vectors = dict(enumerate(rng.normal(0, 1, (200, 6)).round(1).astype(np.float32).tolist()))
    odd = {200: None, 220: [1.0, None, 1.0, 1.0, 1.0, 1.0], 240: [float("nan")] * 6, 260: [float("inf")] * 6, 280: []}
    rows = [(n, v, 0) for n, v in (vectors | odd).items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    whole = {n: np.floor(64 * np.array(v)).astype(int) for n, v in vectors.items()}
    expected = set()
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ v), n) for n, v in whole.items() if n != q)[:20]
        expected |= {(q, rank, n, -score) for rank, (score, n) in enumerate(best, 1)}
    got = top_k_search.nearest_embeddings(spark, str(workdir)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_replies_follow_quotes(spark):
    messages = [(1, 0, "user", "How do I open the index?\nIt is large."), (1, 1, "assistant", "Use the reader."),
                (1, 2, "user", "> Use the READER!\nThanks"), (1, 3, "user", "> > Use the reader.\n> Thanks\n\nMore"),
                (1, 4, "assistant", ">  it is   large\nThen filter it."), (2, 5, None, None)]
    rows = quotations.link_replies(spark.createDataFrame(messages + messages[:1], "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.turn): (r.reply_to, r.branch, r.text) for r in rows.collect()}
    assert got == {(1, 0): (None, 0, messages[0][3]), (1, 1): (0, 0, "Use the reader."), (1, 2): (1, 0, "Thanks"),
                   (1, 3): (2, 0, "More"), (1, 4): (0, 4, "Then filter it."), (2, 5): (None, 5, "")}


def test_repeated_lines_are_quoted_from_the_latest_message(spark, monkeypatch):
    messages = ["Shall we?", "Yes", "Both?", "Yes", "> Yes\nGood", "Hello\nThe report is late.\nBye", "Hello", "> Hello\n>\n> The report is late.\nSorry",
                "> > The report is late.\n> Sorry\nFine", "Yes", "> Both?\n\n> Yes\nWell"]
    rows = spark.createDataFrame([(1, n, "user", m) for n, m in enumerate(messages)], "conv_id long, turn long, role string, text string")
    for bucket in (1000, 2):
        monkeypatch.setattr(quotations, "BUCKET_TURNS", bucket)
        got = {r.turn: r.reply_to for r in quotations.link_replies(rows).collect()}
        assert (got[4], got[7], got[8], got[10]) == (3, 5, 7, 9)


def test_near_duplicates_equal_brute_force(spark, random_texts):
    rng, texts = random.Random(5), list(random_texts) + [None, "", "a b", "a b"]
    for t in random_texts[:60]:
        words = t.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    label = list(range(len(texts)))
    links = defaultdict(set)
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or sets[i] | sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                if not same:
                    links[i].add(texts[j])
                    links[j].add(texts[i])
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = near_duplicates.near_duplicates(docs_of(spark, texts)).collect()
    assert {(r.doc_id, r.class_id, r.links) for r in got} == {(n, label[n], len(links[n])) for n in range(len(texts))}
    assert near_duplicates.keep_one_of_each(spark, docs_of(spark, texts), "").count() == len(set(label))


def test_rows_that_share_an_id_are_kept_by_their_text(spark):
    first, other, third = (" ".join(f"{c}{n}" for n in range(60)) for c in "abc")
    rows = [(1, first), (2, first + " end"), (2, other), (3, third), (3, third), (4, other + " end"), (None, first)]
    docs = spark.createDataFrame([(n, t, None) for n, t in rows], DOCS)
    kept = near_duplicates.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, first), (1, first), (2, other), (3, third)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101)], "a long, b long")
    got = {(r.node, r.component) for r in components(links).collect()}
    assert got == {(n, 0) for n in range(61)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("module, column, wrong", [(quality, "quality", 0.02), (toxicity, "toxic", 0.05)])
def test_classifiers_on_held_out_rows(spark, module, column, wrong):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = module.score_documents(spark, folder).join(labels(spark, folder), "doc_id").where("held_out")
    counts = scored.agg(F.count("*").alias("n"), F.count_if(F.col("predicted") != F.col(column)).alias("wrong")).first()
    assert counts.n > 500 and counts.wrong <= wrong * counts.n


def test_toxicity_tolerates_inserted_characters():
    rng = random.Random(2)
    clean = [" ".join("".join(rng.choice("etaoinshr") for _ in range(6)) for _ in range(30)) for _ in range(120)]
    model = toxicity.train([t + rng.choice([" blockhead", " Nincompoop!"]) for t in clean[:50]], clean[50:])
    scores = toxicity.score_texts(["you blockhead", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d", "blockkhead", "", clean[60]],
                                  toxicity.WordScores(model))
    assert (scores[:4] >= 0.5).all() and (scores[4:] < 0.5).all()


def test_classifiers_without_labels_keep_everything(spark, workdir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    docs = docs_of(spark, ODD_TEXTS)
    assert quality.keep_good(spark, docs, workdir).count() == toxicity.keep_harmless(spark, docs, workdir).count() == len(ODD_TEXTS)
    assert docs.where(held_out("doc_id")).count() < len(ODD_TEXTS)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use the cookies of the site to make it work for you and for all of the others here.</div>
      <article><h1>Head&amp;line</h1><p>The first   paragraph of the article is long enough to be told by its words, and so on.
      <p>Short.<script>var t="</p>";</script></article>
      <div id="comments"><p>The best article that I have read in a long time, and it is by far not the first one.</p></div>
      <form>Search <input></form><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == ("Head&line\nThe first paragraph of the article is long enough to be told by its words, "
                                         "and so on.\nShort.")
    assert main_text.main_text("") == main_text.main_text("<nav>x</nav><p") == ""
    assert main_text.main_text("<p>Only.") == "Only."


PROSE = "The first paragraph of the article is long enough to be told by its words, and so it is on all of the pages."


@pytest.mark.parametrize("inner, expected", [
    ('<h2 id="related-work">Related work</h2><p>{p}', "Related work\n{p}"), ('<h2 id="search">Search</h2><p>{p}', "Search\n{p}"),
    ('<section id="search-algorithms"><p>{p}</p></section>', "{p}"), ('<section id="search-box"><p>{p}</p></section><p>Kept.', "Kept."),
    ('<p class="ad">Buy this<p>{p}<div>{p}</div>', "{p}\n{p}"), ('<p>{p}<ul><li class="share">Share<li>One<li>Two</ul>', "{p}\nOne\nTwo"),
    ('<p>{p}</p><p><a href="x">The whole report</a></p><p>{p}</p>', "{p}\nThe whole report\n{p}"),
    ('<p>{p}</p><ul><li><a href="x">Home</a></ul>', "{p}"), ('<p>{p} <math><mi>x</mi><mo>=</mo><mn>1</mn></math>', "{p} x=1")])
def test_nothing_of_an_article_is_lost(inner, expected):
    assert main_text.main_text(f"<body><nav>Menu</nav><article>{inner.format(p=PROSE)}</article>") == expected.format(p=PROSE)


def test_long_pages_take_time_in_proportion():
    page = "<article>" + f"<p>{PROSE}</p><p>Short.</p>" * 20_000
    assert main_text.main_text(page).count("\n") == 39_999


def test_archives_round_trip(spark, workdir):
    pages = [(1, "http://a.example/", "same"), (2, "http://b.example/x y", "same"), (3, None, None), (4, "u", ""),
             (5, "u", "é" * 100_000), (7, "u", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), workdir)
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.read_archives(spark, workdir).collect()}
    later = {1: 7, 2: 7, 3: 4}
    assert got == {(i, len(b := (h or "").encode()), base64.b32encode(hashlib.sha1(b).digest()).decode(),
                    "revisit" if i in later else "response", later.get(i)) for i, _, h in pages}
    with pytest.raises(ValueError):
        warc.parse(b"WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\n")


@pytest.mark.parametrize("dictionary", ["none", "plain", "compressed"])
def test_archives_of_other_writers(spark, workdir, dictionary):
    body = b"<p>Hello</p>"
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n"

    def record(kind, name, block, *more):
        fields = [f"warc-type:{kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Date: 2025-01-01T00:00:00Z", f"Content-Length: {len(block)}", *more]
        return ("WARC/1.0\r\n" + "\r\n".join(fields) + "\r\n\r\n").encode() + block + b"\r\n\r\n"

    message = "Content-Type: application/http; msgtype=response"
    records = [record("warcinfo", "i", b"software: x\r\n", "Content-Type: application/warc-fields"),
               record("request", "q", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "Content-Type: application/http; msgtype=request"),
               record("response", "r", http + body, message, f"WARC-Payload-Digest: sha1:{digest}", "WARC-Target-URI: http://a.example/\r\n  x"),
               record("revisit", "v", http, message, f"WARC-Payload-Digest: sha1:{digest}", "WARC-Refers-To: <urn:uuid:r>")]
    words = b"" if dictionary == "none" else zstandard.train_dictionary(2000, [b"%d WARC/1.0 %d text" % (n, n * n) * 20 for n in range(200)]).as_bytes()
    encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words)) if words else zstandard.ZstdCompressor()
    frame = zstandard.ZstdCompressor().compress(words) if dictionary == "compressed" else words
    with open(f"{workdir}/other.warc.zst", "wb") as f:
        f.write((struct.pack("<II", 0x184D2A5D, len(frame)) + frame if words else b"") + b"".join(map(encoder.compress, records)))
    got = {r.record_id: (r.record_type, r.page_id, r.url, r.payload_bytes, r.refers_to) for r in warc.read_archives(spark, workdir).collect()}
    assert got == {"urn:uuid:i": ("warcinfo", None, None, 13, None), "urn:uuid:q": ("request", None, None, 0, None),
                   "urn:uuid:r": ("response", None, "http://a.example/ x", len(body), None), "urn:uuid:v": ("revisit", None, None, None, None)}
    with pytest.raises(ValueError):
        warc.describe(*warc.parse(record("response", "r", http + b"other", message, f"WARC-Payload-Digest: sha1:{digest}")))
