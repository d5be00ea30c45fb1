"""The text operators against brute force, on small invented texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reefscore.llm import language_model, repeats, similarity
from reefscore.llm.benchmarks import common_subsequence, find_leaks
from reefscore.llm.components import components
from reefscore.llm.language import fit, identify
from reefscore.llm.language_model import mixture, score_texts
from reefscore.llm.lines import BANDS, _dealt_bands, _shared_bands, _signatures, connected_sets, drop_repeated_lines, like_the_next, shingles
from reefscore.llm.packing import fill_windows, pack
from reefscore.llm.privacy import find_personal_data
from reefscore.llm.quality import judge
from reefscore.llm.repeats import SPAN, drop_repeats, suffix_array
from reefscore.llm.secrets import find_secrets
from reefscore.llm.similarity import LIKELY, join_similar

SCHEMA = "doc_id long, text string, lang string, source string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n))


LONG = invented(1, 3000)
TEXTS = {
    0: invented(2, 120), 1: invented(2, 120), 2: invented(2, 120) + " more", 3: invented(3, 90) + "\n" + invented(4, 30),
    4: invented(5, 60) + "\n" + invented(4, 30), 5: LONG, 6: LONG + " end", 7: "", 8: None, 9: "   \n\t", 10: "a b", 11: "a b",
    12: "é" * 70 + invented(6, 40), 13: "x" * 500,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}", i) for i, t in TEXTS.items()] + [(13, TEXTS[13], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(0)
    for _ in range(300):
        text = bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randint(0, 20)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("group_bytes", [0, 200, repeats.GROUP_BYTES])
def test_repeats_against_brute_force(docs, none, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    seen: dict[bytes, int] = {}
    raw = {i: (t or "").encode() for i, t in TEXTS.items()}
    for i, t in sorted(raw.items()):
        for k in range(len(t) - SPAN + 1):
            seen.setdefault(t[k : k + SPAN], i)
    for row in drop_repeats(docs).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - SPAN + 1):
            if seen[text[k : k + SPAN]] < row.doc_id:
                gone[k : k + SPAN] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), gone.sum(), hashlib.sha256(kept).hexdigest())
    assert drop_repeats(none).count() == 0


def test_repeats_with_a_shared_doc_id(spark):
    quote = invented(20, 15)
    rows = [(1, "before " + quote), (2, invented(21, 40) + quote), (2, quote + invented(22, 40)), (2, "short"), (3, quote), (3, quote)]
    found = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    left = sorted((r.doc_id, bytes(r.kept).decode()) for r in found.collect())
    assert left == sorted([(1, "before " + quote), (2, invented(21, 40)), (2, invented(22, 40)), (2, "short"), (3, ""), (3, "")])


def test_repeats_move_little_text(spark, monkeypatch):
    """Copies are told by the hashes of their pieces; only text that differs from its likes is moved."""
    moved = spark.sparkContext.accumulator(0)
    texts = repeats._texts

    def counted(batches):
        for batch in texts(batches):
            moved.add(sum(map(len, batch.column("text").to_pylist())))
            yield batch

    monkeypatch.setattr(repeats, "_texts", counted)
    kept = drop_repeats(spark.createDataFrame([(i, LONG) for i in range(20)], "doc_id long, text string"))
    assert sorted(r.n_removed for r in kept.collect()) == [0] + [len(LONG)] * 19
    assert moved.value < len(LONG)


def test_similar_documents_against_brute_force(docs, none):
    sets = {}
    for i, t in TEXTS.items():
        w = WORD.findall(t or "")
        sets[i] = frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    for row in join_similar(docs).collect():
        own = sets[row.doc_id]
        links = {s for s in sets.values() if own and s and s != own and len(s & own) >= 0.8 * len(s | own)}
        assert row.n_links == len(links)
        assert row.copy_id == (min(i for i, s in sets.items() if s == own) if own else row.doc_id)
    assert join_similar(none).count() == 0


def test_links_are_whole_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BUCKET", 8)
    rng = random.Random(31)
    common, texts = invented(32, 12), []
    for i in range(40):
        own = invented(300 + i, 80).split()
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join([*own, common]))
            own[rng.randrange(len(own))] = f"new{rng.randrange(1000)}"
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in join_similar(table).collect():
        own = sets[r.doc_id]
        assert r.n_links == len({s for s in sets if s != own and len(s & own) >= 0.8 * len(s | own)})


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (5, 5), (3, 1), (None, 4), (10, 3)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (10, 1), (8, 8), (9, 8)}


def test_bands_are_dealt_out_in_lists():
    rng = random.Random(7)
    bands = {line: [rng.randint(-400, 400) * 1024 + k for k in range(BANDS)] for line in range(-50, 250)}
    lines = [*bands, *range(40)]  # some lines come again, as from another file
    parts = [lines[:90], lines[90:]]
    batches = [pa.RecordBatch.from_pydict({"line": pa.array(part), "bands": pa.array([bands[i] for i in part])}) for part in parts]
    dealt = pa.Table.from_batches(_dealt_bands(batches)).sort_by("deal")
    assert len(dealt) < len(lines) * BANDS
    have: dict[int, set[int]] = {}
    for line, own in bands.items():
        for band in own:
            have.setdefault(band, set()).add(line)
    found = pa.Table.from_batches(_shared_bands(dealt.to_batches(max_chunksize=100))).to_pylist()
    assert sorted((r["band"], r["id"], r["members"]) for r in found) == sorted((b, i, len(own)) for b, own in have.items() if len(own) > 1 for i in own)


def test_repeated_lines(docs, none):
    kept = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert kept[1].text == "" and kept[2].text == "" and kept[0].text == TEXTS[0]
    assert kept[4].text == TEXTS[4].split("\n")[0] and kept[4].n_removed == 1
    assert kept[8].text is None and kept[9].text == TEXTS[9]
    assert drop_repeated_lines(none).count() == 0


def test_shingles_and_neighbours_against_brute_force():
    rng = random.Random(5)
    lines = ["é😀ab", "a", "abcdefg"]
    for _ in range(60):
        line = [*"".join(rng.choices("abcdé ", k=rng.randint(1, 90)))]
        for _ in range(rng.randint(1, 4)):
            line[rng.randrange(len(line))] = "x"
            lines.append("".join(line))
    own = [{line[i : i + 7] for i in range(max(1, len(line) - 6))} for line in lines]
    data = np.frombuffer("".join(lines).encode(), np.uint8)
    ends = np.cumsum([0, *(len(line.encode()) for line in lines)])
    grams, first, last = shingles(data, ends[:-1], ends[1:])
    found = [np.unique(grams[i:j]).astype(np.int64) for i, j in zip(first, last)]
    sizes = np.array([len(s) for s in found])
    assert sizes.tolist() == [len(s) for s in own]
    alike = [len(a & b) >= 0.8 * len(a | b) for a, b in zip(own, own[1:])]
    assert like_the_next(np.concatenate(found), sizes, 0.8).tolist() == alike and any(alike) and not all(alike)
    roots = connected_sets(np.concatenate(found), np.repeat(np.arange(len(sizes)), sizes), sizes, 0.8)
    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            assert len(a & b) < 0.8 * len(a | b) or roots[i] == roots[j]


def test_lines_at_the_limit_become_candidates():
    rng = np.random.default_rng(8)
    letters = rng.integers(97, 123, (10000, 106), dtype=np.uint8)
    # Of 100 shingles in both lines, 80 are common.
    pairs = [bytes(row[part]).decode() for row in letters for part in (np.r_[:96], np.r_[:86, 96:106])]
    found = next(_signatures(iter([pa.record_batch({"text": ["\n".join(pairs)]})])))
    bands = np.array(found["bands"].to_pylist())
    sketch = np.array([[*x] for x in found["sketch"].to_pylist()])
    met = (bands[::2] == bands[1::2]).any(axis=1) & ((sketch[::2] == sketch[1::2]).mean(axis=1) >= LIKELY)
    assert met.mean() >= 0.999


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer
    import os

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(docs.where("doc_id < 13"), with_ids=True).collect()
    for i in range(13):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum((r.ids for r in own), []) == [*reader.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048
    assert pack(none).count() == 0


def test_packing_knows_the_end_mark(spark):
    import zlib

    row = pack(spark.createDataFrame([(5, "a<|endoftext|>b")], "doc_id long, text string"), with_ids=True).collect()[0]
    assert row.ids == [64, 50256, 65, 1] and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(0).integers(1, 512, 1000)
    window, _ = fill_windows(sizes, 2048)
    assert np.bincount(window, weights=sizes).max() <= 2048 and window.max() + 1 <= 1.02 * sizes.sum() / 2048 + 1


def test_language_of_held_out_texts(spark, docs, none):
    rows = [(i, invented(100 + i, 40, "abcdef" if i % 2 else "uvwxyz"), "left" if i % 2 else "right", "s", 0) for i in range(60)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = fit(table.where("doc_id < 40"))
    assert all(r.lang_pred == r.lang for r in identify(table.where("doc_id >= 40"), model, ("lang",)).collect())
    odd = {r.doc_id: r.lang_pred for r in identify(docs, model).collect()}
    assert odd[7] == odd[8] == odd[9] == "und" and odd[0] != "und"
    assert {r.lang_pred for r in identify(docs, fit(none)).collect()} == {"und"}


def test_word_model_beats_unigrams_on_held_out_texts(spark, docs, none):
    rng = random.Random(4)
    nouns = invented(9, 40).split()
    rows = [(i, " ".join(f"{w} {w[::-1]}" for w in rng.choices(nouns, k=50)), None, None, 0) for i in range(40)]
    table = spark.createDataFrame(rows, SCHEMA)
    held = score_texts(table, table.doc_id < 30).where("doc_id >= 30").collect()
    assert all(r.base_score < r.score < 0 and r.n_tokens == 101 for r in held)
    assert {r.doc_id: r.n_tokens for r in score_texts(docs, docs.doc_id < 5).collect()}[8] == 1
    assert score_texts(none, none.doc_id < 5).count() == 0


def test_word_model_learns_from_every_chunk(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = invented(10, 60).split()
    rows = [(i, " ".join(rng.choices(vocabulary, k=50)), None, None, 0) for i in range(120)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(40)
    learned = []
    monkeypatch.setattr(language_model, "CHUNK", 100)
    monkeypatch.setattr(language_model, "mixture", lambda cells, n, uniform: learned.append(n.sum()) or mixture(cells, n, uniform))
    assert score_texts(table, table.doc_id >= 0).count() == 120
    assert learned == [120 * 51]


def test_leaks(spark, docs, none):
    items = spark.createDataFrame([(1, invented(4, 30)), (2, invented(77, 30)), (3, None), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(3, 1), (4, 1)}
    assert find_leaks(none, items).count() == 0 and find_leaks(docs, items.where("false")).count() == 0
    assert common_subsequence([1, 2, 3, 4], [1, 9, 3, 3, 4]) == 3


def test_exact_copies_of_many_items_are_found(spark):
    vocabulary = invented(21, 4000).split()
    rng = random.Random(22)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 60)))) for i in range(600)]
    texts = [(i, " ".join([*rng.choices(vocabulary, k=70), text, *rng.choices(vocabulary, k=70)]), None, None, 0) for i, text in items]
    found = find_leaks(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.item_id for r in found.collect() if r.doc_id == r.item_id} == set(range(600))


def test_paraphrases_that_keep_half_the_words_are_found(spark):
    vocabulary = invented(23, 4000).split()
    rng = random.Random(24)
    items, texts = [], []
    for i in range(200):
        own = rng.choices(vocabulary, k=8 + i % 53)
        items.append((i, " ".join(own)))
        for j in rng.sample(range(len(own) - 4), len(own) // 2):
            own[j] = rng.choice(vocabulary)
        texts.append((i, " ".join([*rng.choices(vocabulary, k=50 + i), *own, *rng.choices(vocabulary, k=70)]), None, None, 0))
    found = find_leaks(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.item_id for r in found if r.doc_id == r.item_id} == set(range(200))
    assert all(r.doc_id == r.item_id and r.common_share >= 0.5 for r in found)


def test_quality_learns_from_labels(spark, none):
    good = [(i, invented(i, 60), None, None, 0) for i in range(200)]
    bad = [(i, " # ".join(invented(i, 60).split()), None, None, 0) for i in range(200, 400)]
    table = spark.createDataFrame(good + bad + [(400, None, None, None, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)] + [(None, 0), (1, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge(table, labels).collect()}
    assert all(kept[i] == (i < 200) for i in range(401))
    assert judge(none, labels).count() == 0


def test_names_on_other_lines_than_their_address_are_found(spark):
    # The name and address are made up for the test.
    rows = [(i, f"{invented(200 + i, 3)} Zebedee zeb@mail.example.org", None, None, 0) for i in range(4)]
    rows += [(9, "zeb@mail.example.org\nyours, Zebedee", None, None, 0), (10, "Zebedee alone", None, None, 0)]
    rows += [(i, invented(i, 5) + "\n" + invented(i + 500, 5), None, None, 0) for i in range(20, 60)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[9].text == "[email]\nyours, [term]" and found[9].spans == "email:0:20,term:28:35"
    assert found[10].text == "Zebedee alone" and all(found[i].text.endswith(" [term] [email]") for i in range(4))


def test_personal_data_and_secrets(spark, none):
    # The address, numbers and key below are made up for the test.
    text = "é write to ann@mail.example.org or +44 20 7946 0958\n4111 1111 1111 1111 from 10.0.0.1 and 300.1.1.1\npassword = hunter22"
    table = spark.createDataFrame([(1, text, None, "a", 0), (2, None, None, None, 0), (3, "9" * 5000, None, None, 0)], SCHEMA)
    found = {r.doc_id: r for r in find_personal_data(table).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert found[1].spans.startswith("email:11:31,phone:35:") and found[2].spans == found[3].spans == ""
    assert found[1].text == "é write to [email] or [phone]\n[card] from [ip] and 300.1.1.1\npassword = hunter22"
    assert found[2].text is None and found[3].text == "9" * 5000
    secret = {r.doc_id: r for r in find_secrets(table).collect()}
    assert secret[1].spans == f"assign:{text.index('password')}:{len(text)}" and secret[2].n_assign == 0
    assert find_personal_data(none).count() == 0 and find_secrets(none).count() == 0


def test_similarity_join_broadcasts_nothing(spark):
    docs = spark.createDataFrame([(i, invented(i % 3, 30)) for i in range(9)], "doc_id long, text string")
    assert "Broadcast" not in join_similar(docs)._jdf.queryExecution().executedPlan().toString()
