"""Labelled samples (indexing, classifiers, scaling, PCA, exports) and squad k-means."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.operators.features import label_indexer
from tessera.plans import samples, squads
from tessera.sources.text import read_libsvm
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize(
    "query, sql",
    [(samples.sample_label_index, samples.SAMPLE_LABEL_INDEX_SQL),
     (samples.sample_feature_categories, samples.SAMPLE_FEATURE_CATEGORIES_SQL)],
    ids=["sample_label_index", "sample_feature_categories"],
)
def test_index_reports_match_sql(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


def test_label_index_agrees_with_string_indexer(spark, root):
    rows = samples.samples_table(spark, root).where("label IS NOT NULL")
    model = label_indexer("label").fit(rows)
    table = {r.label_text: r.label_index for r in samples.sample_label_index(spark, root).collect()}
    assert [t for t, _ in sorted(table.items(), key=lambda kv: kv[1])] == list(model.labels)


def test_label_index_ties_go_alphabetically(spark):
    df = spark.createDataFrame([(2.0,), (1.0,), (3.0,), (3.0,)], "label double")
    got = {r.label_text: r.label_index for r in samples.label_index(df).collect()}
    assert got == {"3.0": 0, "1.0": 1, "2.0": 2}


def test_feature_codes_put_zero_first(spark):
    from tessera.operators.features import feature_categories

    df = spark.createDataFrame([([-1.0, 1.0],), ([0.0, 2.0],), ([4.0, 3.0],), ([5.0, 4.0],), ([5.0, 5.0],)],
                               "features array<double>")
    got = {(r.position, r.value): r.code for r in feature_categories(df, max_categories=4).collect()}
    assert got == {(0, 0.0): 0, (0, -1.0): 1, (0, 4.0): 2, (0, 5.0): 3}


@pytest.mark.parametrize("query", [samples.decision_tree_accuracy, samples.random_forest_accuracy])
def test_tree_models_reach_quality(spark, root, query):
    row = query(spark, root).first()
    n = duck_rows(root, "SELECT COUNT(*) FROM samples WHERE label IS NOT NULL")[0][0]
    assert row.n_train + row.n_test == n
    assert row.accuracy >= 0.9


def test_comparison_shares_the_split(spark, root):
    rows = {r.model: r for r in samples.tree_forest_comparison(spark, root).collect()}
    assert set(rows) == {"decision_tree", "random_forest"}
    assert rows["decision_tree"].n_test == rows["random_forest"].n_test
    assert min(r.accuracy for r in rows.values()) >= 0.9


@pytest.mark.parametrize("query", [samples.svm_pca_accuracy, samples.naive_bayes_accuracy])
def test_binary_models_beat_majority(spark, root, query):
    row = query(spark, root).first()
    assert row.n_train + row.n_test == duck_rows(root, "SELECT COUNT(*) FROM samples")[0][0]
    assert row.accuracy > row.majority_share


def test_naive_bayes_rejects_negative_features(spark, root):
    from tessera.operators import classify
    from tessera.operators.features import as_vector

    df = spark.createDataFrame([(0.0, [1.0, -2.0]), (1.0, [3.0, 1.0])], "label double, f array<double>")
    rows = df.select("label", as_vector("f").alias("features"))
    labels = label_indexer("label").fit(rows)
    with pytest.raises(Exception):
        classify.fit_and_score(rows, rows, [], classify.naive_bayes("features"), labels)[1].collect()


def test_standardized_law(spark, root):
    scaled = np.array([r.scaled for r in samples.samples_standardized(spark, root).collect()])
    feats = np.array([r[0] for r in duck_rows(root, "SELECT features FROM samples")])
    assert scaled.shape == feats.shape
    assert np.allclose(scaled.mean(axis=0), 0.0, atol=1e-9)
    std = scaled.std(axis=0, ddof=1)
    assert np.all(np.isclose(std, 1.0) | np.isclose(std, 0.0))


def test_pca_matches_numpy_up_to_sign(spark, root):
    got = {r.sample_id: r.pcs for r in samples.samples_pca(spark, root).collect()}
    rows = duck_rows(root, "SELECT sample_id, features FROM samples")
    x = np.array([list(f) for _, f in rows])
    cov = np.cov(x, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    top = vectors[:, np.argsort(values)[::-1][:5]]
    want = x @ top
    mine = np.array([got[i] for i, _ in rows])
    for j in range(5):
        a, b = mine[:, j], want[:, j]
        sign = 1.0 if np.dot(a, b) >= 0 else -1.0
        assert np.allclose(a, sign * b, rtol=1e-6, atol=1e-6 * np.abs(b).max())


def test_libsvm_lines_read_back_exactly(spark, root, scratch):
    target = os.path.join(scratch, "libsvm")
    samples.samples_libsvm_text(spark, root, target=target)
    back = spark.read.format("libsvm").option("numFeatures", "8").load(target)
    from tessera.operators.features import as_array

    got = sorted((r.label, tuple(r.f)) for r in back.select("label", as_array("features").alias("f")).collect())
    want = sorted((r[0], tuple(r[1])) for r in duck_rows(root, "SELECT label, features FROM samples WHERE label IS NOT NULL"))
    assert got == want


def test_vector_csv_parses_back(spark, root, scratch):
    target = os.path.join(scratch, "csv")
    out = samples.samples_vector_csv_export(spark, root, target=target)
    got = sorted(tuple(float(v) for v in r.assemble.strip("[]").split(",")) for r in out.collect())
    want = sorted((r[0], *r[1]) for r in duck_rows(root, "SELECT label, features FROM samples WHERE label IS NOT NULL"))
    assert got == want
    first_file = sorted(p for p in os.listdir(target) if p.endswith(".csv"))[0]
    with open(os.path.join(target, first_file), encoding="utf-8") as f:
        assert f.readline().startswith('"[')
    again = samples.samples_vector_csv_export(spark, root, target=target)
    assert again.count() == len(want)


def test_kmeans_centres_are_fixed_point(spark, root):
    centres = sorted(squads.squad_kmeans_centres(spark, root).collect(), key=lambda r: r.cluster)
    pts = np.array([r[:] for r in duck_rows(root, "SELECT x, y, z FROM squads WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL")])
    c = np.array([[r.cx, r.cy, r.cz] for r in centres])
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for j in range(len(c)):
        assert np.allclose(pts[nearest == j].mean(axis=0), c[j], rtol=1e-6)
    assert sum(r.n_points for r in centres) == len(pts)
    cost = squads.squad_kmeans_cost(spark, root).first()
    assert cost.n_points == len(pts)
    assert abs(cost.cost - d.min(axis=1).sum()) <= 1e-9 * cost.cost
    ids = [r[0] for r in duck_rows(root, "SELECT squad_id FROM squads WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL")]
    firsts = {}
    for sid, cl in zip(ids, nearest):
        firsts[cl] = min(firsts.get(cl, sid), sid)
    assert sorted(firsts, key=firsts.get) == list(range(len(c)))


def test_assignment_matches_nearest_centre(spark, root):
    centres = {r.cluster: (r.cx, r.cy, r.cz) for r in squads.squad_kmeans_centres(spark, root).collect()}
    assigned = squads.squad_cluster_assignment(spark, root)
    pts = squads.squad_points(spark, root).select("squad_id", "x", "y", "z")
    for r in assigned.join(pts, "squad_id").limit(200).collect():
        d = {k: ((r.x - c[0]) ** 2 + (r.y - c[1]) ** 2 + (r.z - c[2]) ** 2) ** 0.5 for k, c in centres.items()}
        assert r.cluster == min(d, key=lambda k: (round(d[k], 12), k))
        assert abs(r.distance - d[r.cluster]) < 1e-9
    assert assigned.count() == pts.count()


def test_cost_by_k_elbow(spark, root):
    rows = sorted(squads.squad_kmeans_cost_by_k(spark, root).collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(2, 9))
    assert len({r.n_points for r in rows}) == 1
    drops = [a.cost - b.cost for a, b in zip(rows, rows[1:])]
    assert drops[0] > max(drops[1:])


def test_labels_are_completed_from_libsvm_files(spark, scratch):
    with open(os.path.join(scratch, "part.txt"), "w") as file:  # feature 1 is a category, feature 2 the signal
        file.writelines(f"{3.0 if i % 2 else 7.0} 1:{1 + i % 3} 2:{i % 2 * 10 + i / 100}\n" for i in range(60))
    asked = [(1, None, [1.0, 10.5]), (1, None, [1.0, 10.5]), (2, 7.0, [9.0, 0.1]), (3, None, [9.0, 0.1]), (4, None, [0.0, 0.0])]
    samples_in = spark.createDataFrame(asked, "sample_id long, label double, features array<double>")
    got = sorted(map(tuple, samples.complete_labels(samples_in, read_libsvm(spark, scratch, 2)).collect()))
    assert got == [(1, None, 3.0), (2, 7.0, 7.0), (3, None, 7.0), (4, None, 7.0)]


def test_outliers_among_landed_lines(spark, scratch):
    groups = [(0, 0), (100, 0), (0, 100)]
    lines = [f"{x + dx},{y + dy},0.5" for x, y in groups for dx in (-1, 1) for dy in (-1, 1) for _ in range(5)] + ["9.0,0.0,0.5,"] * 2
    path = os.path.join(scratch, "points.txt")
    with open(path, "w") as file:
        file.write("\n".join(lines))
    rows = squads.line_outliers(spark, path).collect()
    assert [(r.x, r.y, r.z) for r in rows] == [(9.0, 0.0, 0.5)] * 2
    assert abs(rows[0].cx - 18 / 22) < 1e-6 and abs(rows[0].distance - (9 - 18 / 22)) < 1e-6 and rows[0].ratio > 2
    with open(path, "a") as file:
        file.write("\n1.0,oops,2.0")
    with pytest.raises(Exception, match="1.0,oops,2.0"):
        squads.line_outliers(spark, path).collect()
