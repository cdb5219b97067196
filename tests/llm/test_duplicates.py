"""Exact and near duplicates against brute-force versions."""

import re
from collections import defaultdict

import duckdb
import xxhash

from drivefleet.llm import exact_dedup, jobs, simhash


def brute_groups(prints, distance):
    """Component of each document, by comparing all pairs."""
    root = {d: d for d, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, p in prints:
        for b, q in prints:
            if (p ^ q).bit_count() <= distance:
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {d: find(d) for d in root}


def brute_print(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_exact_duplicates_match_sql(spark, small_tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_tables}/documents.parquet')")
    want = sorted(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, jobs.exact_duplicates(spark, small_tables).collect())) == want


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.find_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text_sha256].append(r)
    for members in groups.values():
        assert sum(r.kept for r in members) == 1
        assert {r.group_size for r in members} == {len(members)}
    kept = {r.doc_id: r.keep_id for r in rows}
    assert kept[0] == kept[1] == kept[3] == 2  # the longest, then the first
    assert kept[4] == kept[5] == kept[6] == 6
    assert exact_dedup.find_duplicates(no_docs).count() == 0
    left = exact_dedup.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len(groups)


def test_texts_without_an_id_of_their_own_stay(spark):
    """Made-up rows: null ids, and one id on two texts."""
    rows = [(None, "a b"), (None, "ab"), (None, "c"), (None, "c"), (None, None), (1, "d"), (1, "e"), (1, "e "), (2, "d")]
    left = exact_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(None, "a b"), (None, "c"), (None, None), (1, "d"), (1, "e ")], key=repr)


def test_tree_merge_over_many_runs(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    docs = spark.range(400).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'same' ELSE concat('t', id % 50) END AS text").repartition(7)
    rows = exact_dedup.find_duplicates(docs).collect()
    assert len(rows) == 400 and sum(r.kept for r in rows) == 51
    assert {r.keep_id for r in rows if r.doc_id % 3 == 0} == {0}


def test_fingerprints_match_plain_version(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in simhash.fingerprints(odd_docs).collect():
        if len(texts[r.doc_id] or "") < 1000:
            assert r.fingerprint % 2**64 == brute_print(texts[r.doc_id])


def test_near_groups_match_all_pairs(spark, small_tables):
    rows = jobs.near_duplicate_groups(spark, small_tables).collect()
    want = brute_groups([(r.doc_id, int(r.fingerprint, 16)) for r in rows], 3)
    assert {r.doc_id: r.component_id for r in rows} == want


def test_near_links_within_crowded_tiles(spark, monkeypatch):
    """Chains of fingerprints one to three bits apart, cut into tiny tiles."""
    monkeypatch.setattr(simhash, "TILE", 4)
    base = 0x0123456789ABCDEF
    prints = [(0, base)]
    for i in range(1, 60):
        prints.append((i, prints[-1][1] ^ (1 << (i * 7 % 64)) ^ (1 << (i * 11 % 64))))
    prints += [(100 + i, (base * (2 * i + 3) ** 5) % 2**64) for i in range(60)]
    prints = list({p: (d, p) for d, p in reversed(prints)}.values())
    nodes = spark.createDataFrame([(d, p - 2**64 if p >> 63 else p) for d, p in prints], "node long, fingerprint long")
    roots = {r.node: r.root for r in simhash.connect(simhash.near_links(nodes)).collect()}
    assert {d: roots.get(d, d) for d, _ in prints} == brute_groups(prints, 3)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert found[4].fingerprint == "0" * 16 and found[4].component_id == found[5].component_id == found[6].component_id == 4
    assert found[11].component_id == found[12].component_id == 11
    assert simhash.near_duplicates(no_docs).count() == 0
    left = simhash.keep_one_per_group(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len({r.component_id for r in rows})


def test_near_groups_without_ids_of_their_own(spark):
    """Made-up rows: two texts under one id, and near copies without any id."""
    one, two, three = ("".join(f"{w}{i} " for i in range(300)) for w in ("red", "blue", "green"))
    rows = [(1, one), (1, two), (2, one), (3, two), (None, three), (None, three + "end0 end1 end2 end3"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == len(rows)
    assert len({r.fingerprint for r in groups if r.doc_id is None}) == 3
    assert {r.component_id for r in groups if r.doc_id is None} == {None}
    left = [r.text for r in simhash.keep_one_per_group(docs).collect()]
    assert len(left) == 4 and {one, two, "alone"} < set(left)
