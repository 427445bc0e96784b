"""Reports published as views in the gold namespace."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.plans.layout import (
    DIM_CALENDAR,
    DIM_CUSTOMER,
    FACT_SALES,
    GOLD,
    GOLD_TABLES,
)
from martwright.sources.catalog import publish_view
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A SQL query template that references gold tables through `{table_name}` placeholders."""

    name: str
    tables: tuple[TableSpec, ...]
    query: str

    def publish(self, warehouse: Warehouse) -> str:
        """Create or replace the view, and return its qualified name."""
        view_name = f"{warehouse.namespace(GOLD)}.{self.name}"
        table_names = {spec.name: warehouse.table(spec).name for spec in self.tables}
        publish_view(warehouse.spark, view_name, self.query.format(**table_names))
        return view_name

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Publish the view over the current tables and return it as a DataFrame."""
        return warehouse.spark.table(self.publish(warehouse))


# Both reports pre-aggregate the fact table. This keeps the joins small and reduces skewed keys
# (resellers and the unknown customer) to one row per day.
DAILY_SALES = Report(
    "vw_vendas_diarias",
    (FACT_SALES, DIM_CALENDAR),
    """
    WITH per_day AS (
        SELECT fk_tempo_sk AS tempo_sk, sum(revenue_net) AS receita_liquida, sum(quantity) AS itens
        FROM {fact_vendas}
        GROUP BY fk_tempo_sk
    )
    SELECT data, receita_liquida, itens
    FROM per_day JOIN {dim_tempo} USING (tempo_sk)
    """,
)
REVENUE_BY_STATE = Report(
    "vw_receita_por_estado",
    (FACT_SALES, DIM_CALENDAR, DIM_CUSTOMER),
    """
    WITH per_customer AS (
        SELECT fk_tempo_sk AS tempo_sk, fk_customer_sk AS customer_sk, sum(revenue_net) AS revenue
        FROM {fact_vendas}
        GROUP BY fk_tempo_sk, fk_customer_sk
    ),
    per_state AS (
        SELECT tempo_sk, state, CAST(sum(revenue) AS decimal(28,2)) AS receita_liquida
        FROM per_customer JOIN {dim_cliente} USING (customer_sk)
        GROUP BY tempo_sk, state
    )
    SELECT data, state, receita_liquida
    FROM per_state JOIN {dim_tempo} USING (tempo_sk)
    """,
)
REPORTS = (DAILY_SALES, REVENUE_BY_STATE)


def publish_reports(
    warehouse: Warehouse, tables: Collection[TableSpec] = GOLD_TABLES
) -> None:
    """Publish the reports that depend only on the given tables."""
    for report in REPORTS:
        if all(spec in tables for spec in report.tables):
            report.publish(warehouse)
