"""Embeddings, components and web archives against plain Python on made-up rows."""

import gzip
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from batchwatch.llm import near_vectors, warc
from batchwatch.llm.components import connect


def test_components_of_long_chains_and_stars(spark):
    draw = random.Random(2)
    chain = list(range(100, 160))
    draw.shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), *((7, i) for i in range(8, 40)), (3, 3), (7, 8)]
    found = {r["node"]: r["component"] for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 160)}, **{i: 7 for i in range(8, 40)}}


def test_near_vectors_equal_all_comparisons(spark):
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(12):
        centre = draw.normal(size=16)
        for _ in range(6):
            rows.append((len(rows), (centre + draw.normal(size=16) * 0.12).astype("f4").tolist(), int(draw.integers(2))))
    rows += [(100, rows[0][1], rows[0][2]), (101, rows[0][1], None), (102, None, 1), (103, [0.0] * 16, 1), (104, [float("nan")] * 16, 1), (105, [None, 1.0], 1), (106, [1.0], 1), (107, [], 1)]
    usable = {i: (label, np.array(v, dtype=float)) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: [] for i, _, _ in rows}
    for i, (a, x) in usable.items():
        for j, (b, y) in usable.items():
            if i != j and a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                near[i].append(j)
    first = {i: i for i in near}
    for _ in near:
        first = {i: min([first[i], *(first[j] for j in near[i])]) for i in near}
    assert sum(map(len, near.values())) > 20
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block in (2048, 9):
        found = near_vectors.near_vectors(table, 0.98, block=block).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {i: (len(near[i]), c, c == i) for i, c in first.items()}
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_archives_round_trip(spark, workdir):
    large = "<p>ü</p>" * 200
    rows = [(1, "http://a", large), (2, None, large), (9, "http://c d", large), (4, "http://d", None), (5, "http://e", "small"), (6, "http://f", "small"), (7, "http://g", large + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, f"{workdir}/archives")
    found = {r["page_id"]: r for r in warc.read_records(index, f"{workdir}/archives").collect()}
    assert set(found) == {r[0] for r in rows}
    for i, _, html in rows:
        data, r = (html or "").encode(), found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if i in (1, 2) else ("response", None))
        assert r["payload"] is None if i in (1, 2) else bytes(r["payload"]) == data
    odd = [(1, None, large), (1, None, large), (None, "http://x", ""), (None, None, None), (None, None, "x" * 2_000_000)]
    odd = spark.createDataFrame([(*row, "x") for row in odd], "page_id long, url string, html string, digest string")
    back = warc.archive_round_trip(odd).collect()
    assert sorted(len(r["payload"]) for r in back) == [0, 0, len(large.encode()), len(large.encode()), 2_000_000]
    (path,) = {r["path"] for r in index.select("path").limit(1).collect()}
    with gzip.open(f"{workdir}/archives/{path}") as archive:
        assert re.search(rb"^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r$", archive.read(), re.M)
    some = warc.read_records(index.where(F.col("page_id").isin(5, 7)), f"{workdir}/archives").collect()
    assert {r["page_id"] for r in some} == {5, 7}
    assert warc.archive_round_trip(pages.limit(0)).count() == 0
