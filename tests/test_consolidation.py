"""Names that count as the same customer."""

from steelyard.operators import consolidation


def test_white_space_case_and_typed_names(spark):
    customers = spark.createDataFrame([(4, "Acme  Steel"), (2, "　ACME steel\n"), (3, "Acmé Steel"), (5, "  "), (6, ""), (7, None), (8, "Acme Steel.")],
                                      "customer_id long, name string")
    found = {r.customer_id: r.master_id for r in consolidation.customer_masters(customers).collect()}
    assert found == {4: 2, 2: 2, 3: 3, 5: 5, 6: 6, 7: 7, 8: 8}
    rows = spark.createDataFrame([(1, 4, None), (2, None, "acme steel "), (3, 99, "ACMÉ steel"), (4, 99, "nobody"), (5, None, " "), (6, 3, "acme steel")],
                                 "project_id long, customer_id long, customer_name string")
    moved = {r.project_id: (r.customer_id, r.customer_name) for r in consolidation.relinked(rows, customers).collect()}
    assert moved == {1: (2, None), 2: (2, "acme steel "), 3: (3, "ACMÉ steel"), 4: (99, "nobody"), 5: (None, " "), 6: (3, "acme steel")}
