import numpy as np
from plain import base_dir, components, table

from lendwise.llm import jobs
from lendwise.llm.near_vectors import near_duplicate_vectors
from lendwise.llm.vector_search import top_inner_products


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def best(rows: dict, queries: list, k: int) -> set:
    ids = np.array(sorted(rows))
    matrix = np.floor(1024 * np.array([rows[i] for i in ids.tolist()], float)).astype(np.int64)
    place, found = {i: n for n, i in enumerate(ids.tolist())}, set()
    for query in queries:
        scores = matrix @ matrix[place[query]]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        found |= {(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    return found


def test_search_agrees_with_all_scores(spark):
    rows = {r["vec_id"]: r["embedding"] for r in table("sf0.01", "embeddings") if usable(r["embedding"])}
    found = jobs.nearest_vectors(spark, base_dir("sf0.01")).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == best(rows, [i for i in rows if i % 100 == 0], 10)
    assert len(found) == len(set(found))


def test_search_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = {i: rng.integers(-2, 3, 4).astype(float).tolist() for i in range(300)}
    odd = {900: None, 901: [], 902: [1.0, None, 0.0, 0.0], 903: [float("nan")] * 4, 904: [float("inf")] * 4}
    data = spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<double>")
    found = top_inner_products(data, data.where("vec_id % 50 = 0"))
    assert {tuple(r) for r in found.collect()} == best(rows, range(0, 300, 50), 10)
    few = data.where("vec_id < 4")
    assert {tuple(r) for r in top_inner_products(few, few).collect()} == best({i: rows[i] for i in range(4)}, range(4), 10)
    assert top_inner_products(data.limit(0), data).collect() == []
    assert top_inner_products(data, data.limit(0)).collect() == []


def linked(rows: list[dict], cosine: float) -> dict:
    by_label: dict = {}
    for r in rows:
        if r["label"] is not None and usable(r["embedding"]) and any(r["embedding"]):
            by_label.setdefault(r["label"], []).append(r)
    counts, links = {r["vec_id"]: 0 for r in rows}, []
    for own in by_label.values():
        matrix = np.array([r["embedding"] for r in own], float)
        matrix /= np.linalg.norm(matrix, axis=1)[:, None]
        near = matrix @ matrix.T >= cosine
        np.fill_diagonal(near, False)
        for a, b in zip(*np.nonzero(near)):
            counts[own[a]["vec_id"]] += 1
            links.append((own[a]["vec_id"], own[b]["vec_id"]))
    reached = components(counts, links)
    return {i: (counts[i], reached[i]) for i in counts}


def test_near_vectors_agree_with_all_pairs(spark):
    expected = linked(table("sf0.01", "embeddings"), 0.98)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in jobs.near_vectors(spark, base_dir("sf0.01")).collect()}
    assert found.keys() == expected.keys()
    pairs = sum(n for n, _ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _ in found.values()) >= 0.99 * pairs


def test_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 24))
    rows = [{"vec_id": i, "label": i % 20 % 3, "embedding": (base[i % 20] * (1 + i % 2) + 0.02 * (i % 5) * rng.normal(size=24)).tolist()} for i in range(200)]
    rows += [{"vec_id": 200 + i, "label": 1, "embedding": v} for i, v in enumerate([None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24])]
    rows += [{"vec_id": 300 + i, "label": None, "embedding": base[0].tolist()} for i in range(2)]
    data = spark.createDataFrame([(r["vec_id"], r["label"], r["embedding"], 1) for r in rows], "vec_id long, label int, embedding array<double>, copies int")
    result = near_duplicate_vectors(data).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in result} == linked(rows, 0.98)
    assert near_duplicate_vectors(data.limit(0)).collect() == []


def test_odd_rows_all_return(spark):
    rows = table("odd", "embeddings")
    assert jobs.near_vectors(spark, base_dir("odd")).count() == len(rows)
    jobs.nearest_vectors(spark, base_dir("odd")).collect()


def test_rare_vector_lengths_are_searched(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(3000)] + [(5000 + i, [1.0, 2.0, float(i)]) for i in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, vectors.where("vec_id = 5000")).orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == [5001, 5002]
