"""Document operators against brute force, exact round trips and odd rows."""

import random
import re

import numpy as np
import pytest

from loanlake.llm import decontamination, packing, repeats, simhash, tokenfile
from loanlake.llm.wordids import WordEncoder, vocabulary_path

SCHEMA = "doc_id long, text string, start string, part int"  # the last two clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 9))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(60)
    made = [(i, text(rng.randint(1, 90))) for i in range(25)]
    made += [(100 + i, f"{text(12)} {shared}. {text(9)}") for i in range(6)]
    made += [(200, made[0][1]), (201, "ab " * 400), (202, text(6000)), (203, None), (204, ""), (205, " \n\t"), (None, text(40))]
    return made + [made[3], (301, "Ünïted, STATES!! 12,5 <|endoftext|> don't ΣΑΣ")]


def test_cached_words_encode_like_the_tokenizer(rows):
    encoder = WordEncoder(vocabulary_path(), cache_words=50)
    for _, text in rows:
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_packing_places_every_id_once(spark, rows):
    pieces = packing.pack_documents(frame(spark, rows), capacity=256).collect()
    encoder, tokens, windows = WordEncoder(vocabulary_path()), {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length <= 256
        tokens.setdefault(p.doc_id, []).append((p.start, p.ids))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text in rows:
        copies = sum(i == doc_id for i, _ in rows)
        expected = encoder.encode(text) + np.array([1], "<u4").tobytes()
        got = b"".join(ids for _, ids in sorted(set(tokens[doc_id])))
        assert got == expected and sum(len(ids) for _, ids in tokens[doc_id]) == copies * len(expected)
    for placed in windows.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(frame(spark, [])).count() == 0


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(1, 1000, 400)
    sums = np.bincount(packing.balance(sizes, 40), sizes, 40)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 20


def test_token_file_round_trip(spark, rows, scratch):
    tokenfile.write_token_file(frame(spark, rows), f"{scratch}/ids")
    got = sorted(tokenfile.read_token_file(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    encoder, end = WordEncoder(vocabulary_path()), np.array([1], "<u4").tobytes()
    expected = sorted((-1 if i is None else i, encoder.encode(t) + end) for i, t in rows)
    assert [(-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in got] == expected
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    single = tokenfile.look_up_documents(spark, f"{scratch}/ids", [202, 3, 12345]).collect()
    assert sorted((r.doc_id, bytes(r.ids)) for r in single) == [(i, ids) for i, ids in expected if i in (3, 202)]


@pytest.mark.parametrize("values", [[0], [5, 5, 5], list(range(1, 300)), [3, 10**9, 10**9 + 1]])
def test_elias_fano_selects_each_value(values):
    code = tokenfile.EliasFano.encode(np.array(values))
    assert code.decode().tolist() == values == [code.select(i) for i in range(len(values))]


def test_simhash_groups_match_brute_force(spark, rows):
    near = rows + [(400 + i, " ".join(rows[-3][1].split()[: 40 - i])) for i in range(3)]
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(spark, frame(spark, near)).collect()}
    prints = sorted({(simhash.fingerprint(t), i) for i, t in near}, key=repr)
    label = {p: p[1] for p in prints}
    for _ in prints:
        for p in prints:
            ids = [label[q] for q in prints if (p[0] ^ q[0]).bit_count() <= 3 and label[q] is not None]
            label[p] = min(ids, default=None)
    assert got == {(i, f"{h:016x}"): label[h, i] for h, i in prints}
    kept = simhash.keep_one_of_each_group(spark, frame(spark, near))
    assert kept.columns == ["doc_id", "text", "start", "part"]
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(map(repr, set(label.values())))


def test_benchmark_overlap_matches_brute_force(spark, rows):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passage = words(rows[26][1])[14:40]
    items = [(1, " ".join(passage)), (2, "12 5"), (3, None), (10, "!?"), (11, rows[2][1]), (None, passage[0]), (1, " ".join(passage))]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w and item else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    expected = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= items_here
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlap(spark, frame(spark, rows), benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr) == sorted(expected, key=repr)
    clean = decontamination.drop_contaminated(spark, frame(spark, rows), benchmark)
    assert clean.count() == sum(not e[2] for e in expected)
    none = benchmark.limit(0)
    assert decontamination.drop_contaminated(spark, frame(spark, rows), none).count() == len(rows)


def test_repeated_passages_match_brute_force(spark, rows):
    known = [(i, t) for i, t in dict.fromkeys(rows) if i is not None]
    seen, expected = set(), {}
    for doc_id, text in sorted(known, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        expected[doc_id] = (len(data), bytes(c for c, g in zip(data, gone) if not g))
    repeated = known + [known[3]]
    got = repeats.remove_repeats(spark, frame(spark, repeated)).collect()
    assert len(got) == len(repeated)
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in got} == expected
    assert repeats.remove_repeats(spark, frame(spark, [])).count() == 0


def test_common_passage_is_not_compared_in_one_group(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeats, "work_dir", lambda *_: scratch)
    rng = random.Random(6)
    noise = lambda: "".join(rng.choices("abcdefghijklmnop", k=120))
    shared = "".join(rng.choices("qrstuvwxyz", k=150))
    edges = [(noise(), noise()) for _ in range(3000)]
    docs = frame(spark, [(i, before + shared + after) for i, (before, after) in enumerate(edges)])
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(spark, docs).collect()}
    assert kept.pop(0) == edges[0][0] + shared + edges[0][1]
    # An edge may by chance go on with the character it has in an earlier document.
    assert all(len(text) <= 240 and edges[i][0].startswith(text[:110]) and edges[i][1].endswith(text[-110:]) for i, text in kept.items())
    compared = spark.read.parquet(f"{scratch}/differing").selectExpr("explode(cuts) AS cut")
    sizes = compared.groupBy("cut.mark").agg({"cut.count": "sum", "*": "count"}).collect()
    assert max((r[1] + 99 * r[2] for r in sizes), default=0) < 200_000


def test_copied_document_has_one_range_joined_by_shuffle_if_heavy(spark, monkeypatch):
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefghijklmnop", k=30_000))
    docs = frame(spark, [(1, text), (2, text), (3, "own " + text[:5000] + " own " + text[9000:])])
    found = {r.doc: [tuple(x) for x in r.ranges] for r in repeats.repeated_passages(spark, docs).collect()}
    assert found == {2: [(0, 30_000 - 99)], 3: [(4, 4901), (5009, 21_000 - 99)]}
    monkeypatch.setattr(repeats, "BROADCAST_MAX_BYTES", 0)
    kept = repeats.remove_repeats(spark, docs)
    assert "Broadcast" not in kept._jdf.queryExecution().toString()
    assert {r.doc_id: bytes(r.kept).decode() for r in kept.collect()} == {1: text, 2: "", 3: "own  own "}


def test_parts_settled_in_steps_give_what_the_whole_gives(monkeypatch):
    rng = np.random.default_rng(7)
    rows = np.zeros(6000, repeats.SEGMENT)
    rows["mark"], rows["doc"], rows["count"] = rng.integers(0, 40, 6000) ** 2 // 40, rng.permutation(6000), 1
    rows["bytes"] = rng.integers(0, 90, 6000)
    expected = set(repeats.split_copies(rows)[1]["doc"].tolist())
    monkeypatch.setattr(repeats, "DEALT_ROWS", 500)
    found = [b.to_pydict() for b in repeats.settle(iter(np.split(rows, 30)), 5000)]
    kinds = {k: [d for f in found for d, kind in zip(f["doc"], f["kind"]) if kind == k] for k in (0, 1, 2)}
    # Of segments under a crowded mark some copies are left to the passages cut from them.
    assert kinds[2] and set(kinds[0]) <= expected <= set(kinds[0]) | set(kinds[2])
    assert set(range(6000)) - expected == set(kinds[1] + kinds[2]) - expected


@pytest.mark.parametrize("fingerprints", [0, 5, 10**4, 10**6, 10**9, 10**12])
def test_close_fingerprints_share_a_shard_at_any_size(fingerprints):
    rng = np.random.default_rng(fingerprints % 97)
    masks = simhash.shard_masks(fingerprints, 3)
    for _ in range(500):
        flipped = sum(1 << int(bit) for bit in rng.choice(64, 3, replace=False))
        assert any(not mask & flipped for mask in masks)


def test_trees_find_every_link_between_random_fingerprints(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 6_000, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False))) for n in rng.integers(1, 6, 900)]
    values = np.unique(np.concatenate([base, base[:900] ^ np.array(flips, np.uint64)]))
    near = {(int(a), int(b)) for a in values for b in values[np.bitwise_count(values ^ a) <= 3] if a < b}
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    found = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(rows, 3).collect()]
    assert {tuple(sorted(pair)) for pair in found} == near and len(near) > 400
