"""Vector search, whitening and fill-in-the-middle on small tables made up for the tests, against brute force and round trips."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from lakeops.llm import infill, nearest, queries, whitening

VECTORS = "vec_id bigint, embedding array<float>, rank string, n string, whitened string"
ODD = [(900, None), (901, [1.0, None, 2.0]), (902, [float("nan"), 0.0, 0.0]), (903, [0.0, float("inf"), 0.0]), (None, [1.0, 1.0, 1.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "r", "n", "w") for i, v in rows], VECTORS)


def clustered(n: int, width: int, seed: int) -> list[tuple[int, list[float]]]:
    """Vectors around a few far-apart centres, a third of them copies of one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 5, (6, width))
    found = centres[rng.integers(0, 6, n)] + rng.normal(0, 0.2, (n, width))
    found[::3] = found[0]
    return [(i, row.astype(np.float32).tolist()) for i, row in enumerate(found)]


def brute_force(rows, asked, k, scale):
    whole = {i: [int(np.floor(scale * np.float64(np.float32(c)))) for c in v] for i, v in rows}
    out = {}
    for q in asked:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("settings", [{}, {"pivots": 7, "group_entries": 60, "block_rows": 50}, {"pivots": 1, "k": 500}])
def test_the_best_matches_equal_brute_force(spark, settings):
    rows = clustered(300, 3, 1) + [(400, [1.0]), (401, []), (402, [1e6, -1e6, 3.0])]
    table = vectors(spark, rows + ODD)
    got = nearest.top_matches(table, table.filter("vec_id % 10 = 0"), **settings)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    want = brute_force([(i, (v + [0.0] * 3)[:3]) for i, v in rows], [i for i, _ in rows if i % 10 == 0], settings.get("k", 5), 256)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()} == want


def test_far_vectors_are_not_sent(spark):
    rows = [r for r in clustered(600, 8, 2)]
    whole = np.floor(np.array([v for _, v in rows]) * 256)
    points = whole[:40]
    apart = nearest._distances(points, points)
    own = nearest._distances(whole, points).argmin(axis=1)
    away = nearest._distances(whole, points)[np.arange(len(whole)), own]
    near = [(int(own[i]), float(away[i]), i, float(whole[i] @ whole[i])) for i in range(len(whole))]
    radius = np.array([away[own == j].max(initial=0) for j in range(len(points))])
    least = nearest.least_values(apart, radius, near, 5)
    values = (whole * whole).sum(axis=1) - nearest._distances(whole, whole) ** 2
    for i in range(len(whole)):
        assert np.sort(np.delete(values[i], i))[-5] >= least[own[i]] - 1e-3


def test_groups_of_queries_stay_within_their_capacity():
    count = np.array([5, 0, 120, 7, 3, 40])
    apart = np.abs(np.subtract.outer(np.arange(6), np.arange(6))).astype(float)
    first, parts, groups = nearest.group_cells(apart, count, 50)
    load = np.zeros(groups)
    for at, n, c in zip(first, parts, count, strict=True):
        load[at:at + n] += c / n
    assert (load <= 50).all() and parts[2] == 3


def test_inner_products_stay_exact_at_any_size():
    big = np.array([[2.0**40, 3.0], [1.0, 1.0]])
    assert nearest._products(big, big).tolist() == [[(1 << 63) - 1, 2**40 + 3], [2**40 + 3, 2]]


def test_no_vectors_no_matches(spark):
    none = vectors(spark, ODD)
    assert nearest.top_matches(none, none).count() == 0
    assert nearest.top_matches(vectors(spark, [(1, [1.0, 2.0])]), none).count() == 0
    assert whitening.whiten(none.filter("vec_id IS NOT NULL")).count() == 0


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    drawn = rng.normal(0, 1, (500, 5)) @ rng.normal(0, 1, (5, 5)) + 3
    drawn[::3] = drawn[0]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(drawn)] + [(700, [2.5])]
    table = vectors(spark, rows + [(i, v) for i, v in ODD if i != 902]).repartition(40)
    got = {r.vec_id: r for r in whitening.whiten(table, components=4).collect()}
    whole = np.floor(64 * np.array([(v + [0.0] * 5)[:5] for _, v in rows])).astype(int)
    fit = np.unique(np.vstack([whole, [[64] * 3 + [0] * 2]]), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert set(got) == {i for i, _ in rows} | {None} and got[3].rank == "r"
    want = (whole - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    have = np.array([got[i].whitened for i, _ in rows])
    np.testing.assert_allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(got[1].explained, values[:4] / values.sum(), rtol=1e-9)
    assert got[1].n == len(fit) and got[1].identity_error < 1e-9
    sums = fit.sum(axis=0)
    assert all(int(got[i].deviation) == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(w, sums, strict=True))
               for (i, _), w in zip(rows, whole, strict=True))


def test_deviations_beyond_64_bits_are_exact():
    rows, sums = np.array([[5, -7], [1 << 28, 3]]), [10**12, -(10**13)]
    want = [sum((10**9 * int(x) - s) ** 2 for x, s in zip(r, sums, strict=True)) for r in rows]
    assert [int(v) for v in whitening._deviations(rows, sums, 10**9).to_pylist()] == want


def test_equal_vectors_have_no_components(spark):
    got = whitening.whiten(vectors(spark, [(i, [1.0, 2.0]) for i in range(9)])).collect()
    assert len(got) == 9 and all(r.whitened == [] and r.deviation == 0 and r.n == 1 for r in got)


@pytest.mark.parametrize("width", [1, 2, 6, 30])
def test_rank_one_updates_keep_the_spectrum(width):
    rng = np.random.default_rng(width)
    rows = np.round(rng.normal(0, 3, (90, width)))  # rounding makes equal eigenvalues and exact zeros likely
    rows[:, width // 2:] *= rng.integers(0, 2)
    parts = [whitening.Spectrum.empty(width).add(part) for part in np.array_split(rows, 7)]
    found = whitening.Spectrum.empty(width)
    for part in parts:
        found = found.merge(part)
    centred = rows - rows.mean(axis=0)
    np.testing.assert_allclose(found.basis * found.values @ found.basis.T, centred.T @ centred, atol=1e-9)
    np.testing.assert_allclose(found.basis.T @ found.basis, np.eye(width), atol=1e-11)


TEXTS = {1: None, 2: "", 3: "one line", 4: "a\nb\n", 5: "\n\n\n", 6: "holds <S> itself\nb", 7: "é\n中文\n😀", None: "no\nid\n", 8: "<\nS>\n<M\n>P>"}


def test_infill_texts_follow_the_cuts_and_come_back(spark):
    texts = TEXTS | {k: "".join(f"line {k} {j}\n" for j in range(k % 13)) + "end" * (k % 2) for k in range(100, 180)} | {200: "word " * 400_000 + "\nx"}
    docs = spark.createDataFrame([(i, t, "p", 1) for i, t in texts.items()] * 2, "doc_id bigint, text string, form string, rest int")
    made = infill.fill_in_middle(docs)
    rows = made.collect()
    assert len(rows) == 2 * len(texts) and set(made.columns) == set(docs.columns) | {"n_lines", "prefix_chars", "middle_chars"}
    for r in rows:
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        lo, hi = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(p) for p in (lines[:lo], lines[lo:hi], lines[hi:]))
        if not text or "<S>" in text:
            want = ("plain", text, None, None)
        elif draws[3] % 100 < 50:
            want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            want = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        assert (r.form, r.text, r.prefix_chars, r.middle_chars, r.n_lines, r.rest) == (*want, len(lines), 1)
    assert {(r.doc_id, r.text) for r in infill.restore_texts(made).collect()} == {(i, t or "") for i, t in texts.items()}
    assert infill.restore_texts(infill.fill_in_middle(docs.limit(0))).count() == 0


def test_infill_shares_and_marks(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(400)], "doc_id bigint, text string")
    forms = [r.form for r in infill.fill_in_middle(docs, share=25, suffix_first=0, marks=("[1]", "[2]", "[3]")).collect()]
    assert 60 < forms.count("psm") < 140 and "spm" not in forms
    with pytest.raises(ValueError):
        infill.fill_in_middle(docs, marks=("aba", "cd", "e"))


def test_queries_on_written_tables(spark, tmp_path):
    rows = clustered(120, 4, 5)
    vectors(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    spark.createDataFrame(list(TEXTS.items())[:7], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.closest_vectors(spark, str(tmp_path)).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == brute_force(rows, [0, 50, 100], 5, 256)
    white = queries.whitened_components(spark, str(tmp_path))
    assert white.count() == 120 * 4 and {r.component for r in white.select("component").distinct().collect()} == {1, 2, 3, 4}
    for r in queries.infill_texts(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
