import numpy as np
import pytest

from cuspide.llm.vector_duplicates import near_duplicate_vectors


def brute_force(rows, least=0.98):
    """n_links and component of every vector by comparing all pairs."""
    def unit(row):
        _, vector, label = row
        if label is None or not vector or any(v is None or not np.isfinite(v) for v in vector) or not any(vector):
            return None
        x = np.array(vector, dtype=np.float32).astype(float)
        return x / np.linalg.norm(x)

    units = [unit(r) for r in rows]
    linked = {r[0]: set() for r in rows}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if units[i] is not None and units[j] is not None and a[2] == b[2] and len(a[1]) == len(b[1]):
                if units[i] @ units[j] >= least:
                    linked[a[0]].add(b[0])
                    linked[b[0]].add(a[0])
    result = {}
    for key in linked:
        seen, todo = {key}, [key]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        result[key] = (len(linked[key]), min(seen), min(seen) == key)
    return result


SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, part int"


def found(spark, rows, partitions=3):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(partitions)
    return {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}


def test_equals_comparing_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 64))
    rows = []
    for k in range(700):
        # A tight group, groups around the limit, and single vectors.
        centre = centres[0] if k < 200 else centres[k % 40]
        noise = 0.1 if k < 200 else random.choice([0.05, 0.14, 0.5])
        rows.append((k, (centre + noise * random.normal(size=64)).tolist(), int(k % 40 > 30)))
    rows += [(1000 + k, rows[k][1], rows[k][2]) for k in range(0, 60, 2)]
    rows += [(2000, [2 * v for v in rows[300][1]], rows[300][2]), (2001, [-v for v in rows[300][1]], rows[300][2])]
    assert found(spark, rows) == brute_force(rows)


def test_unusable_vectors_are_linked_with_nothing(spark):
    good = [1.0] * 8
    vectors = [None, [], [0.0] * 8, good[:7] + [None], good[:7] + [float("nan")], good[:7] + [float("inf")]]
    rows = [(k, v, 1) for k, v in enumerate(vectors)]
    rows += [(10, good, None), (11, good, None), (12, good, 2), (13, good, 1), (14, good[:7], 1), (15, good, 1)]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, rows)[15] == (1, 13, False)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (6, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    result = sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str)
    assert result == [(5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (None, 0, None, True)]


def test_empty_table(spark):
    assert found(spark, []) == {}


@pytest.mark.parametrize("block", [7, 64])
def test_groups_larger_than_a_block(spark, monkeypatch, block):
    monkeypatch.setattr("cuspide.llm.vector_duplicates.BLOCK", block)
    random = np.random.default_rng(5)
    rows = [(k, (np.ones(16) + random.choice([0.05, 0.13]) * random.normal(size=16)).tolist(), 1) for k in range(150)]
    assert found(spark, rows) == brute_force(rows)
