"""Deduplication, mixing, tokens, packing and secrets against plain versions.

All texts, including anything that looks like a credential, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loko.llm import exact_dedup, mixing, packing, secret_scan, simhash, token_files
from loko.llm.components import component_roots, local_roots
from loko.llm.tokenizing import TextEncoder, read_definition

#: Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, kept string, part string, fingerprint string, __row int"
WORDS = "pond tide reef kelp gate mud heron crab Salt WIND naïve été".split()


def rows():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["", None, " \t\n", "one", "One", "ÉTÉ", "été", texts[0].upper(), " ".join(WORDS * 4000)]
    texts += [texts[1]] * 40
    out = [(i, t, ("a", "b", None, "c")[i % 4], "x", "y", "z", i) for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, "lost", "a", None, None, None, None), (None, "lost", "a", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs):
    groups = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(hashlib.sha256(lowered(text).encode()).hexdigest(), []).append(doc_id)
    got = exact_dedup.duplicate_groups(docs, frequent=0.1).collect()
    assert len(got) == len(rows())
    for r in got:
        ids = groups[r.text_sha256]
        best = max((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(ids), r.doc_id == best)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for result in (
        exact_dedup.duplicate_groups(none), simhash.near_duplicate_groups(none), mixing.mix_sources(none, [1]),
        packing.pack_documents(none, definition, 1), secret_scan.scan_unseen(none, secret_scan.RULES),
    ):
        assert result.count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs):
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows()]
    a, b = np.nonzero([[(x ^ y).bit_count() <= 2 for _, y in prints] for _, x in prints])
    root = local_roots(len(prints), a, b)
    smallest = {}
    for (i, _), r in zip(prints, root):
        if i is not None:
            smallest[r] = min(i, smallest.get(r, i))
    want = sorted((str(i), f"{p:016x}", str(smallest.get(r))) for (i, p), r in zip(prints, root))
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    assert simhash.drop_near_duplicates(docs).count() == len(set(root))


def test_different_texts_stay_without_ids_of_their_own(spark):
    texts = [" ".join(WORDS[i : i + 6]) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[3]), (7, texts[4])]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[4])]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, want))


def test_tiles_find_every_component():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    near = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << np.uint64(k)) for k in (0, 9, 40)]))
    left, right = simhash.linked_roots(near, near, 2)
    place = {v: i for i, v in enumerate(near.tolist())}
    got = local_roots(len(near), *(np.array([place[v] for v in side.tolist()]) for side in (left, right)))
    assert np.array_equal(got, local_roots(len(near), *np.nonzero(np.bitwise_count(near[:, None] ^ near) <= 2)))


def test_parts_of_a_tile_lose_no_link(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 700), dtype=np.uint64)
    prints = np.unique(np.concatenate((base, base ^ flips[0], base ^ flips[0] ^ flips[1]))).view(np.int64)
    table = spark.createDataFrame([(v,) for v in prints.tolist()], "fingerprint long")
    place = {v: i for i, v in enumerate(prints.tolist())}
    links = [(place[r.a], place[r.b]) for r in simhash.near_links(table, 2, tile=40).collect()]
    got = local_roots(len(prints), *np.array(links).T)
    assert np.array_equal(got, local_roots(len(prints), *np.nonzero(np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 2)))


def test_components_of_paths_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(-5, 200), (7, 7)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {-5: -5, 200: -5}


@pytest.mark.parametrize("budget", [0, 1, 7, 500, 40_001, 10**9])
def test_budget_is_met_closely(budget):
    sizes, counts = np.array([0, 1, 3, 50, 900, 20_000]), np.array([4, 2, 5, 30, 40, 3])
    take = mixing.fit_budget(sizes, counts, budget)
    assert ((take >= 0) & (take <= counts)).all()
    assert 0 <= min(budget, int((sizes * counts).sum())) - int((take * sizes).sum()) < 50


@pytest.mark.parametrize("length", [33_000, 400_000, 30_000_000])
def test_few_long_documents_fill_the_budget(length):
    sizes, counts = np.array([length, length + 1, length + 2]), np.ones(3, np.int64)
    for share in (1.2, 1.49, 2.5):
        taken = int((mixing.fit_budget(sizes, counts, int(share * length)) * sizes).sum())
        assert taken // length == int(share) and taken <= share * length
    sizes, counts = np.append(sizes, [1, 700]), np.array([1, 1, 1, 700, 2000])
    assert (mixing.fit_budget(sizes, counts, 2 * length + 5000) * sizes).sum() == 2 * length + 5000


def test_budget_takes_the_same_share_of_all_lengths():
    sizes = np.unique(np.random.default_rng(6).lognormal(6, 1, 3000).astype(int))
    counts, budget = np.ones(len(sizes), np.int64), int(sizes.sum() * 0.8)
    take = mixing.fit_budget(sizes, counts, budget)
    assert (take * sizes).sum() == budget
    assert all(0.7 < part.mean() < 0.9 for part in np.array_split(take, 4))
    assert (take != mixing.fit_budget(sizes, counts, budget, seed=8)).any()


def test_mix_meets_targets_and_repeats(docs):
    mix = mixing.mix_sources(docs, [3, 1, 2], 1.5)
    got = mix.collect()
    assert len(got) == len(rows())
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows()}
    assert all(r["size"] == words[r.doc_id] and r.taken <= 2 * r["size"] for r in got)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert mine[0].source_size == sum(r["size"] for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7), [3, 1, 2], 1.5).collect()))


ODD = ["", " ", "  ", "a  b", "a \n b", "x\n ", "don't we'll", "½ cup²", "<|endoftext|> x", "a <|endoftext|> x", "a<|endoftext|><|endoftext|>", "<|endoftext", "日本 語", "\t x \x1c y", " lead", "tail  ", "it 's"]


def test_encoder_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, ours = Tokenizer.from_file(path), TextEncoder(read_definition(path))
    for text in ODD + [r[1] or "" for r in rows()]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_and_packing_hold_every_id(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, definition = TextEncoder(read_definition(path)), read_definition(path)
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    ids = {r.doc_id: encoder.encode(r.text or "") for r in unique.collect()}
    token_files.write_token_files(unique, definition, 2, str(tmp_path / "ids"))
    start, end = 0, (2).to_bytes(4, "little")
    for r in token_files.token_starts(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        data = ids[r.doc_id] + end
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(data) // 4, zlib.crc32(data))
        start += r.n_tokens
    pieces = packing.pack_documents(unique, definition, 1, 64).orderBy("doc_id", "start").collect()
    joined, filled = {}, {}
    for p in pieces:
        assert p.start * 4 == len(joined.get(p.doc_id, b""))
        joined[p.doc_id] = joined.get(p.doc_id, b"") + bytes(p.ids)
        filled.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    assert joined == {i: x + (1).to_bytes(4, "little") for i, x in ids.items()}
    for parts in filled.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 64 and at & (at - 1) == 0  # full, or a power of two


# Invented strings that only look like credentials.
SECRETS = [
    (1, "password = 'hunter2hunter2' and Token:abc"), (2, "é AKIA" + "Z9" * 8 + " deadbeef" * 1 + "0123456789abcdef"),
    (3, None), (4, "api_key=short api-key=xx secret: token:abcdefghijklmnop"), (5, "password = 'hunter2hunter2' and Token:abc"),
    (5, "password = 'hunter2hunter2' and Token:abc"), (6, "nothing"),
]


def test_secret_spans_and_ledger(spark, tmp_path):
    table = spark.createDataFrame(SECRETS, "doc_id long, text string")
    ledger = secret_scan.update_ledger(table.where("doc_id < 3"), str(tmp_path / "ledger"))
    first = ledger.count()
    ledger = secret_scan.update_ledger(table, str(tmp_path / "ledger"))
    assert (first, ledger.count()) == (6, 15)  # three rules for each text, copies once
    assert secret_scan.scan_unseen(table, secret_scan.RULES, ledger).count() == 0
    assign = re.compile(secret_scan.RULES[0].pattern.replace(r"\x20", " "))
    for r in secret_scan.secret_spans(table, ledger).collect():
        text = dict(SECRETS)[r.doc_id] or ""
        want = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, s.kind, s.end) for s in r.spans] == sorted(want)
