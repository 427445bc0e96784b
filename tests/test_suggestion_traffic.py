"""Check which data is shuffled when fitting the recommendation model."""

from martwright.learning import suggestions
from martwright.operators.joins import skew_join


def test_customer_weights_are_never_shuffled_per_purchase(spark, monkeypatch):
    join_input_columns = []

    def spy_on_join(left, right, keys):
        join_input_columns.extend([set(left.columns), set(right.columns)])
        return skew_join(left, right, keys)

    monkeypatch.setattr(suggestions, "skew_join", spy_on_join)
    purchases_df = spark.range(0, 30, 1, 1).selectExpr(
        "string(id % 10) AS customer_id", "string(id % 7) AS product_id"
    )
    assert suggestions.suggestions(purchases_df, 2).count() == 20
    assert any("member_0" in columns for columns in join_input_columns)
    assert not any(
        {"member_0", "product_id"} <= columns for columns in join_input_columns
    )
