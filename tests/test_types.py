"""Type inference and casting of text cells."""

from hoopframe.functions import types

CASES = [
    (["1", "+7", "-3"], "bigint", [1, 7, -3]),
    (["1,234", ""], "bigint", [1234, None]),
    ([".500", "1", "N/A"], "double", [0.5, 1.0, None]),
    (["True", "False"], "boolean", [True, False]),
    (["1,234", "Inactive"], "string", ["1234", "Inactive"]),
    (["34:12", "25-100"], "string", ["34:12", "25-100"]),
    (["1d", "2f"], "string", ["1d", "2f"]),
    (["", None, "NaN"], "double", [None, None, None]),
    (["-2.5e3", ".5"], "double", [-2500.0, 0.5]),
]


def test_wide_inference_and_cast(spark):
    width = max(len(c[0]) for c in CASES)
    names = [f"c{i}" for i in range(len(CASES))]
    rows = [tuple(case[0][r] if r < len(case[0]) else None for case in CASES) for r in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    inferred = {r["column"]: (r["type"], r["n_missing"]) for r in types.infer_column_types(df, names).collect()}
    for name, (cells, expected_type, _) in zip(names, CASES):
        assert inferred[name][0] == expected_type, name
        assert inferred[name][1] == sum(1 for c in cells if c is None or c in types.MISSING_TOKENS) + (width - len(cells))
    cast = types.cast_columns(df, {n: inferred[n][0] for n in names}).collect()
    for name, (cells, _, values) in zip(names, CASES):
        assert [cast[r][name] for r in range(len(cells))] == values, name


def test_long_table_inference(spark):
    cells = [("G", "40"), ("G", "10"), ("MP", "1,300"), ("MP", "300"), ("MP.1", "32.5"), ("MP.1", ""), ("Split", "Place"), ("Split", None)]
    df = spark.createDataFrame(cells, "column string, value string")
    got = {r["column"]: (r["type"], r["n_cells"], r["n_missing"]) for r in types.infer_cell_types(df).collect()}
    assert got == {"G": ("bigint", 2, 0), "MP": ("bigint", 2, 0), "MP.1": ("double", 2, 1), "Split": ("string", 2, 1)}


def test_all_missing_tokens_count():
    assert len(types.MISSING_TOKENS) == 19
