from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cinerank.llm import components, exact_dedup, simhash
from tests.llm.rows import ODD, docs_of


def _bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_match_brute_force(spark):
    rows = ODD + [(100 + i, f"text {i % 40}" + " " * (i % 3)) for i in range(400)]
    got = exact_dedup.duplicate_groups(docs_of(spark, rows)).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_bare(text), []).append((-len(text or ""), doc_id is None, doc_id))
    want = sorted(
        (str(doc_id), str(min(g)[2]), len(g), doc_id == min(g)[2], hashlib.sha256(_bare(text).encode()).hexdigest())
        for doc_id, text in rows
        for g in [groups[_bare(text)]]
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in got) == want


def test_exact_dedup_keeps_whole_rows_once(spark):
    docs = docs_of(spark, ODD)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(_bare(r.text) for r in rows) == sorted({_bare(t) for _, t in ODD})
    assert {r.doc_id for r in rows} == {5, 4, None, 6, 7, 8}  # the longest original of each text


def test_bloom_filter_never_misses_a_repeat(spark):
    from pyspark.sql import functions as F

    digests = spark.range(3000).select(F.sha2((F.col("id") % 2900).cast("string"), 256).alias("digest"))
    flagged = digests.filter(exact_dedup.may_repeat(digests, 3000)(F.col("digest")))
    repeated = digests.groupBy("digest").count().filter("count > 1")
    assert repeated.join(flagged, "digest", "left_anti").count() == 0
    assert flagged.count() < 800  # 200 rows repeat; the rest mostly passes


def test_empty_tables(spark):
    none = docs_of(spark, [])
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="aB c\nd é", max_size=60))
def test_fingerprint_matches_bitwise_count(text):
    assert simhash.fingerprint(text.encode()) == _slow_fingerprint(text)


def test_near_links_connect_what_brute_force_connects(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(60)}
    for v in list(values)[:30]:  # chains of small changes
        for _ in range(8):
            v ^= (1 << pick.randrange(64)) | (1 << pick.randrange(64))
            values.add(v)
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    got = {v: roots.get(s, s) for v, (s,) in zip(values, signed)}
    for a, b in itertools.combinations(values, 2):
        assert (got[a] == got[b]) == (find(a) == find(b))


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[1000 + i] == 1000 for i in range(1, 300)) and len(got) == 339


def test_near_duplicates_of_odd_rows(spark):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs_of(spark, ODD)).collect()}
    assert rows[2, "0" * 16] == rows[3, "0" * 16] == rows[4, "0" * 16] == 2
    assert {c for (i, _), c in rows.items() if i in (1, 5)} == {1}
    kept = simhash.drop_near_duplicates(docs_of(spark, ODD))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "2", "6", "7", "8", "None"]
