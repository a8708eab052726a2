"""Each corpus operator against a plain version of itself, on small made-up documents.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import (html_text, lines, near_copies, packing, pieces, quality, secrets, shards, topk,
                         warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {c: c + 32 for c in range(65, 91)}
COLUMNS = "doc_id long, text string, source string, n_lines string, key int, id int, row string, `group` int, piece int"
PROSE = "the quick brown fox jumps over the lazy dog and runs far away from here " * 3


def _documents() -> list[tuple]:
    """Copies, near copies, shared lines, white space, very long and missing texts, repeated rows."""
    words = [f"w{k}" for k in range(60)]
    near = words[:30] + ["other"] + words[31:]
    texts = [
        " ".join(words), " ".join(words).upper(), " ".join(near), " ".join(words[:48]), " ".join(words[:40]),
        None, "", " \t\n ", "two words", "Two  words", "a b c d e", "é É é\x0bİ K", "\n".join(["Same line "] * 3),
        PROSE, " ".join(f"x{k % 997}" for k in range(30_000)), "# * $ | < > & %\n" * 4,
        *[f"Shared LINE\x0c\nown line {k}\n" + " ".join(f"v{k}{j}" for j in range(12)) for k in range(12)],
    ]
    rows = [(k, t, f"host{k % 3}" if k % 7 else None) for k, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id at all", None), (None, None, None)]
    return [(*row, "x", 1, None, "r", 2, 3) for row in rows]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def _multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def test_quality_measures(documents, no_documents):
    expected = Counter()
    for doc_id, text, *_ in _documents():
        text = text or ""
        words = WORD.findall(text)
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen, covered = Counter(grams), set()
        for k, gram in enumerate(grams):
            if seen[gram] > 1:
                covered.update(range(k, k + 5))
        lines_with_words = [x for x in text.split("\n") if WORD.search(x)]
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines_with_words) - len(set(lines_with_words)), len(covered),
                 len(words) < 10 or 100 * len(covered) > 20 * len(words)] += 1
    found = quality.judge_documents(documents).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert _multiset(found.collect()) == expected
    assert quality.judge_documents(no_documents).count() == 0


def test_bad_hosts_are_turned_down_but_small_ones_get_the_benefit_of_the_doubt(spark):
    hosts = [("good", 1000, 20), ("fair", 800, 60), ("bad", 900, 880), ("one page", 1, 1), ("fine", 500, 10)]
    judged = quality.host_verdicts(spark.createDataFrame(hosts, "host string, n long, failed long"))
    assert {r.host for r in judged.where("host_failed").collect()} == {"bad"}


def test_good_documents_of_a_bad_host_are_dropped(spark):
    """Good texts fall with their host, those of other hosts and of none stay."""
    rows = [(k, PROSE + str(k) if k % 20 == 0 else "short", "bad") for k in range(200)]
    rows += [(1000 + k, " ".join(f"word{k * j}" for j in range(30)), "good" if k % 2 else None) for k in range(100)]
    rows = [(k, " ".join(f"own{k}x{j}" for j in range(30)) if text.startswith(PROSE) else text, host) for k, text, host in rows]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.row.source for r in judged if r.host_failed} == {"bad"}
    assert sum(not r.base_failed and not r.kept for r in judged) == 10
    assert {r.row.doc_id for r in judged if r.kept} == {r.row.doc_id for r in judged if r.row.doc_id >= 1000 and not r.base_failed}


def test_shared_lines_go(documents, no_documents):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)

    rows, owners = _documents(), defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if not key(x) or len(owners[key(x)]) < 10]
        expected[doc_id, "\n".join(kept), len(every), len(every) - len(kept)] += 1
    cleaned = lines.drop_common_lines(documents)
    assert cleaned.columns == [c for c in documents.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert _multiset(cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert sum(row[3] for row in expected) == 12
    assert lines.drop_common_lines(no_documents).count() == 0


def _groups(rows: list[tuple]) -> dict:
    """Near copies by comparing all pairs."""
    sets = []
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(FOLD))
        grams = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets.append((doc_id, grams))
    root = list(range(len(sets)))
    for _ in range(8):
        for a, (_, one) in enumerate(sets):
            for b, (_, two) in enumerate(sets):
                if one and 100 * len(one & two) >= 80 * len(one | two):
                    root[a] = root[b] = min(root[a], root[b])
    found = Counter()
    for a, (doc_id, grams) in enumerate(sets):
        ids = [sets[b][0] for b in range(len(sets)) if root[b] == root[a] and sets[b][0] is not None]
        found[doc_id, len(grams), min(ids) if grams and ids else doc_id] += 1
    return found


def test_near_copies(documents, no_documents):
    found = near_copies.near_copy_groups(documents)
    assert _multiset(found.collect()) == _groups(_documents())
    assert near_copies.near_copy_groups(no_documents).count() == 0


def test_near_copies_linked_through_a_chain_of_many(spark):
    """Neighbours overlap enough, the ends do not; and many texts share a long passage."""
    words = [f"c{k}" for k in range(200)]
    rows = [(100 - k, " ".join(words[4 * k:4 * k + 60])) for k in range(30)]
    passage = " ".join(f"p{k}" for k in range(40))
    rows += [(200 + k, passage + " " + " ".join(f"q{k}x{j}" for j in range(k % 5 + 1))) for k in range(60)]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _multiset(found.collect()) == _groups(rows)


def test_near_copies_are_compared_by_whole_hashes(spark):
    """The last shingles of two texts differ, but have the same upper half of their hashes."""
    pairs = [(101788, 211208), (215226, 297811), (110154, 231139), (188922, 227641)]
    rows = [(10 * k + side, " ".join(f"h{k}x{j}" for j in range(length)) + f" p q r s u{word}")
            for k, pair in enumerate(pairs * 2) for length in (7 + k // 4,) for side, word in enumerate(pair)]
    upper = [[int(next(near_copies.shingle_sets(pa.array([f"p q r s u{w}"])))[0]) >> 32 for w in p] for p in pairs]
    assert all(a == b for a, b in upper)
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _multiset(found.collect()) == _groups(rows)


def test_sketches_rule_out_most_pairs_but_no_link(spark):
    """Sets of sizes on both sides of a power of two, so that their sketches differ in length."""
    rng = np.random.default_rng(5)
    sets, pairs = [], []
    for k in range(200):
        base = rng.integers(0, 1 << 64, 600, np.uint64)
        n = 460 + k % 100
        kept = n if k % 2 else int(n * rng.uniform(0.75, 1))
        sets += [np.unique(base[:n]), np.unique(np.r_[base[:kept], rng.integers(0, 1 << 64, k % 3, np.uint64)])]
        pairs += [(2 * k, 2 * k + 1), (2 * k + 1, 2 * k), (2 * k, 2 * k - 1)][:3 if k else 2]
    lengths = [len(near_copies.sketch(s)) for s in sets]
    assert {(lengths[a] > lengths[b]) - (lengths[a] < lengths[b]) for a, b in pairs} == {-1, 0, 1}
    shared = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
    near = {p for p, both in shared.items() if 180 * both >= 80 * (len(sets[p[0]]) + len(sets[p[1]]))}
    table = spark.createDataFrame([(k, near_copies.sketch(s).tolist()) for k, s in enumerate(sets)],
                                  "set_id long, sketch array<long>")
    asked = spark.createDataFrame([(a, b, len(sets[a]), len(sets[b])) for a, b in pairs], "a long, b long, n long, m long")
    left = {(r.a, r.b) for r in near_copies.perhaps_near(asked, table, 80).collect()}
    assert near <= left and not {p for p, both in shared.items() if not both} & left


def test_one_document_of_each_group_stays(documents):
    kept = near_copies.one_per_group(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and not {1, 2, 4, 9} & set(ids) and {3, 5, 6, 7, 8} <= set(ids)


def test_credentials(documents, no_documents):
    body = "xyz" * 10
    token = f"ghp_{body}{secrets.checksum(body)}"
    text = f"İ Password: 'hunter22' token=abc AKIA{'Z' * 16} {'0f' * 12} {token} {token[:-1]}_"
    found = [(kind, text[start:end]) for kind, start, end in secrets.secret_spans(text)]
    assert found == [("assign", "Password: 'hunter22"), ("access", "AKIA" + "Z" * 16), ("hex", "0f" * 12),
                     ("github", token)]
    assert secrets.secret_spans("secret=token:abcdefgh") == []
    assert secrets.blank_out("my token=abcdef12 and 0123456789abcdef0123456789", "*") == "my * and *"
    redacted = secrets.redact_secrets(documents)
    assert _multiset(redacted.collect()) == _multiset(documents.collect())
    assert secrets.redact_secrets(no_documents).count() == 0


def test_credentials_of_random_texts():
    """The keyword pass finds what searching the whole text for each pattern finds. All texts are made up."""
    plain = [("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
              lambda m: len(m[1]) >= 6),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    parts = ["password", "PassWd", "secret", "ToKen", "api_key", "apikey", "API_", "key", "=", ":", " ", "'", '"', "abc", "abcdef",
             "AKIA", "A" * 9, "Z9" * 8, "0f" * 6, "deadbeef" * 3, "İ", "é", "ſecret", "toKen", "\n", "\t", ".", "-"]
    draw, order = random.Random(7), [name for name, _, _ in plain]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        expected = [(m.start(), order.index(name), m.end()) for name, pattern, valid in plain
                    for m in pattern.finditer(text) if valid(m)]
        found = [span for span in secrets.secret_spans(text) if span[0] in order]
        assert found == [(order[k], start, end) for start, k, end in sorted(expected)], text


def test_packing(documents, no_documents):
    import tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    placed = packing.pack_pieces(packing.token_pieces(documents, ranks, end_id=2)).collect()
    by_text = defaultdict(list)
    for row in placed:
        by_text[row.doc_id].append(row)
    for doc_id, text, *_ in _documents():
        if doc_id in (None, 0):
            continue
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        cut = sorted(by_text[doc_id], key=lambda r: r.piece)
        assert b"".join(r.ids for r in cut) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [r.start for r in cut] == [sum(r.length for r in cut[:k]) for k in range(len(cut))]
        assert all(r.length == 1024 for r in cut[1:])
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for used in sequences.values():
        used.sort()
        assert [at for at, _ in used] == [sum(n for _, n in used[:k]) for k in range(len(used))]
        assert sum(n for _, n in used) <= 1024
    assert len(sequences) == -(-sum(r.length for r in placed) // 1024)
    assert packing.pack_pieces(packing.token_pieces(no_documents, ranks, end_id=2)).count() == 0


def test_texts_with_a_million_blanks():
    """The ids are those of the tokenizer that the vocabulary belongs to, also for the text around the blanks."""
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    encoder = packing.byte_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    many = " " * 1_000_000
    for text in (many, f"a b{many}", f"a b{many}c", f"a<|endoftext|>\n{many}\nc  d", f"{many}x{many}!", "\n" * 150_000 + "x",
                 "\t \x1c" * 40_000 + "x"):
        assert packing.encode_text(encoder, text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_piece_transducer_agrees_with_the_model(spark, documents, no_documents):
    import random

    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.transducer(path)
    draw = random.Random(5)
    parts = ["the", "ing", " ", "  ", "\n", "▁", "é", "漢字", "😀", "aaaa", "0012", "².", ");", "\t", "_a", "İ"]
    for _ in range(500):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert own.encode(text).tolist() == model.encode(text)
    ids = documents.select("text", pieces.encode_pieces(documents.text, path).alias("ids"))
    for text, back in ids.select("text", pieces.decode_pieces(ids.ids, path)).collect():
        assert back == (text or "")
    assert no_documents.select(pieces.encode_pieces(no_documents.text, path)).count() == 0


def test_runs_searched_side_by_side_get_the_ids_of_the_model():
    import random

    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceTransducer(path)
    draw = random.Random(7)
    # Words made up for the test, of which many need a step back; some have characters without a piece.
    parts = ["th", "e", "ing", "tion", "ß", "漢", "😀", "00", "1", ".", "\n", "\0", "lich", "ab"]
    words = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)] + ["x", "ab" * 200]
    found = own.shortest_paths(["▁" + word for word in words])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == model.encode(words)
    texts = [" ".join(draw.choices(words, k=20)) for _ in range(50)] + ["", " ", "a  b", "▁ c"]
    assert [ids.tolist() for ids in own.encode_all(texts)] == model.encode(texts)
    assert own.encode_all([]) == own.shortest_paths([]) == []


def test_models_that_would_be_read_wrongly_are_refused():
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    pieces.check_kind(content)
    for part, setting, value in (("trainer_spec", "model_type", 1), ("trainer_spec", "byte_fallback", False),
                                 ("normalizer_spec", "precompiled_charsmap", b"x"),
                                 ("normalizer_spec", "remove_extra_whitespaces", True)):
        model = ModelProto.FromString(content)
        setattr(getattr(model, part), setting, value)
        with pytest.raises(ValueError):
            pieces.check_kind(model.SerializeToString())


def test_shards(documents, no_documents):
    rows = shards.assign_shards(documents, shards=5).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in _documents())
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    where = defaultdict(set)
    for r in rows:
        where[r.text_crc32].add(r.shard)
    assert all(len(found) == 1 for found in where.values())
    assert shards.assign_shards(no_documents).count() == 0


def test_shard_capacity_is_the_smallest_possible():
    import itertools

    import numpy as np
    rng = np.random.default_rng(3)
    for _ in range(30):
        sizes = rng.integers(0, 50, 9)
        sizes[rng.integers(9)] = 120
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *cuts), (*cuts, 9)))
                   for cuts in itertools.combinations_with_replacement(range(10), 3))
        assert shards.smallest_capacity(sizes, 4) == best
        cuts = shards.cut_groups(sizes, 4)
        assert max(sizes[a:b].sum() for a, b in zip((0, *cuts), (*cuts, 9))) == best


def test_archives(spark):
    big, rows = "<p>é</p>" * 300, []
    rows += [(k, f"http://a.example/{k} x\n", big if k % 2 else "small") for k in range(6)]
    rows += [(9, None, None), (5, "http://again.example", big), (None, "u", "no id")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    listed = warc.write_archives(warc.with_revisits(pages), "2020-01-01T00:00:00Z")
    found = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                     r.payload and bytes(r.payload)) for r in warc.read_archives(listed).collect())
    expected = Counter()
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = html == big and page_id != 5
        expected[f"urn:page:{'' if page_id is None else page_id}", "revisit" if again else "response",
                 "urn:page:5" if again else None, len(data), hashlib.sha1(data).hexdigest(),
                 None if again else data] += 1
    assert {k[:5]: n for k, n in found.items()} == {k[:5]: n for k, n in expected.items()}
    assert {k[5] or b"" for k in found} == {k[5] or b"" for k in expected}
    with pytest.raises(ValueError):
        warc.parse_record(warc.record_bytes("urn:page:1", None, b"abc", "now")[:-5] + b"\r\n\r\n")
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), "now")).count() == 0


def test_top_products(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).astype("float32").tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(700, vectors[0]), (700, vectors[0]), (5, vectors[5])]
    odd = [(50, None), (750, [float("nan")] * 8), (800, [None] * 8), (None, vectors[1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.top_products(frame, frame.vec_id % 50 == 0, k=5)
    impacts = np.floor(np.array([v for _, v in rows], "float32").astype(float) * 256).astype(int)
    expected = Counter()
    for a, (query, _) in enumerate(rows):
        if query % 50 == 0:
            scores = sorted((-int(impacts[a] @ impacts[b]), rows[b][0]) for b in range(len(rows)) if b != a)
            expected.update((query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1))
    assert _multiset(found.collect()) == expected
    assert topk.top_products(frame.limit(0), frame.vec_id % 50 == 0, k=5).count() == 0


def test_top_products_of_very_large_components(spark):
    """Scores near the largest 64-bit integer are exact, also where floating point cannot tell them apart."""
    rows = [(k, [7e6 if k % 3 else -7e6, 7e6 + k / 64]) for k in range(40)]
    impacts = {k: [math.floor(256 * x) for x in v] for k, v in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_products(table, F.col("vec_id") % 10 == 0, k=3).collect()
    expected = []
    for q in range(0, 40, 10):
        scores = sorted((-sum(a * b for a, b in zip(impacts[q], impacts[k])), k) for k in impacts if k != q)
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(scores[:3], 1)]
    assert sorted(map(tuple, found)) == expected


def test_page_text(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, yes.</div>
      <div id=story><h2>A &amp; B</h2><p>First   one,\nwith <b>bold</b> text. It goes on, and on, for a while.
      <p>Short.<script>var t = "</p>";</script><aside>Aside, with text. And more.</aside>
      <ul><li>one<li>two</ul><form><label>Mail</label><input></form></div>
      <div class=comments><p>I liked it, very much. So did we all, at length and with care.</p></div>
      <footer>&copy; us</footer></body></html>"""
    texts = spark.createDataFrame([(page,), (None,), ("",), ("plain text",), ("<p>one <p>",)], "html string")
    found = [r[0] for r in texts.coalesce(1).select(html_text.extract_text("html")).collect()]
    article = "A & B\n\nFirst one, with bold text. It goes on, and on, for a while.\n\nShort.\n\none\n\ntwo"
    assert found == [article, "", "", "plain text", "one"]


def test_page_text_outside_the_longest_part():
    long = "This goes on, and on, for quite a while; then it stops. " * 8
    many = "".join(f"<p>{k} {long}</p>" for k in range(20))
    expected = [f"{k} {long}".strip() for k in range(20)]
    menu = "<div class=links><ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul></div>"
    for tag in ("article", "div"):
        page = (f"<body>{menu}<{tag}><h1>Title</h1><p>An intro, with some text. {long}</p><p class=by>By A</p>"
                f"<div class=body>{many}</div><p>The end, for now. {long}</p></{tag}></body>")
        found = html_text.main_text(page).split("\n\n")
        assert found[0] == "Title" and found[1].startswith("An intro") and found[-1].startswith("The end")
        assert [t for t in found if t in expected] == expected and "Home" not in found
    page = f"<body>{menu}<div><h1>Title</h1><p class=by>By A</p><div class=body>{many}</div></div></body>"
    assert html_text.main_text(page).split("\n\n") == ["Title", "By A", *expected]
    items = many.replace("<p>", "<li>").replace("</p>", "</li>")
    page = f"<body>{menu}<div class=story><p>Before the list.</p><ul>{items}</ul><p>After it.</p></div></body>"
    assert html_text.main_text(page).split("\n\n") == ["Before the list.", *expected, "After it."]


def test_page_text_in_elements_named_after_other_parts():
    long = "This goes on, and on, for quite a while; then it stops. " * 4
    paragraphs = [f"{k} {long}".strip() for k in range(4)]
    article = f"<h1>Title</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}"
    advert = f"<div class=ad><p>Buy it, now. {long}</p></div>"
    comments = f"<div class=comments>{f'<p>I liked it, very much. {long}</p>' * 9}</div>"
    for start, end in (("<div class='site has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"),
                       ("<div class='page with-menu'>", "</div>"), ("<form action=/page>", "</form>"),
                       ("<form><div class='sidebar-left'>", "</div></form>"), ("<div id=menu-page>", "</div>"),
                       ("<div class=comments-open>", "</div>"), ("<span class=widget>", "</span>")):
        for inside, after in ((advert + comments, ""), ("", advert + comments), ("", "")):
            if after and "comments" in start:
                continue
            page = f"<body>{start}{article}{inside}{end}{after}<form><label>Mail</label></form></body>"
            assert html_text.main_text(page).split("\n\n") == ["Title", *paragraphs], (start, inside, after)
    assert html_text.main_text("<div class=has-sidebar><p>Short.</p></div>") == "Short."


def test_malformed_pages():
    """Whatever is wrong with a page, the rest of it is read."""
    article = "<p>A long paragraph, with commas, that says a lot about the thing, and more.</p>" * 3
    plain = html_text.main_text(article)
    assert plain.count("A long paragraph") == 3
    for before in ("<![ x>", "<!DOCTYPE html [ <!ENTITY x 'y'> ]>", "<?php x ?>", "<!-->", "<!-- a --!>", "<![CDATA[ x ]]>",
                   "<!doctype html><!-- [ -->", "</b></p></div>", "<!>"):
        assert html_text.main_text(before + article) == plain, before
    assert html_text.main_text(article + "<!-- never closed <b>bold") == plain


def test_menus_without_a_name():
    """Lists of links beside the paragraphs are left out, links within the text are not."""
    paragraphs = [f"Paragraph {k} says, at some length, what happened, and <a href=x>where</a> it was seen." for k in range(6)]
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul>"
    body = menu + "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "<h3>More</h3>" + menu
    expected = ["Title", *[p.replace("<a href=x>", "").replace("</a>", "") for p in paragraphs]]
    for page in (f"<body>{body}</body>", f"<body><div>{body}</div></body>"):
        assert html_text.main_text(page).split("\n\n") == expected


def test_deeply_nested_pages_take_no_longer_than_flat_ones():
    """Twenty thousand unclosed elements; the effort must not grow with the square of the depth."""
    started = time.process_time()
    html_text.main_text("<div>" * 20_000 + "<p>Text, and text." * 20 + "</span>" * 20_000)
    html_text.main_text(("<div class=ad>" + "long text, " * 12) * 5_000)
    assert time.process_time() - started < 20


def test_frequent_tokens_are_counted_in_little_memory():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 22, 2000).astype(np.uint64) ** 2 // (1 << 22)) for _ in range(500)]
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    tracemalloc.start()
    found, n = near_copies.frequent_tokens(sets, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == tokens[counts >= 4].tolist() and n.tolist() == counts[counts >= 4].tolist()
    assert peak < 2.5 * sum(s.nbytes for s in sets)
    assert near_copies.frequent_tokens(sets[:2], 4)[0].tolist() == []
    assert near_copies.frequent_tokens([np.zeros(0, np.uint64)], 4)[0].tolist() == []
