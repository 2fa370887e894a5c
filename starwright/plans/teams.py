"""Sales along the reporting line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.hierarchy import team_totals
from starwright.plans.sales_mart import FACT, SalesStar, load_sales_star
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import run_warehouse


def team_sales(mart: SalesStar) -> DataFrame:
    """Each employee's own sales and those of their whole team, from a stored star."""
    wh = mart.warehouse
    own = mart.table(FACT).groupBy("employee_id").agg(F.sum("order_dollars").cast("decimal(38,2)").alias("own_dollars"))
    employees = mart.table("dim_employee").select("employee_id", "last_name", "first_name", "reports_to")
    wh.replace("employee_sales", employees.join(own, "employee_id", "left"))
    employees = wh.read("employee_sales").withColumn("team_dollars", F.col("own_dollars"))
    teams = team_totals(
        employees, "employee_id", "reports_to", ["team_dollars"], lambda df, name: wh.read_snapshot(wh.replace(name, df))
    )
    return employees.drop("team_dollars").join(teams, "employee_id").select(
        "employee_id", "last_name", "first_name", "team_size", "own_dollars",
        F.col("team_dollars").cast("decimal(38,2)").alias("team_dollars"),
    )


def manager_team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star and report every employee's own and team dollars."""
    return team_sales(load_sales_star(SourceTables(spark, source_dir), run_warehouse(spark, "sales")))
