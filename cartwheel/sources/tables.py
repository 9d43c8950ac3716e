"""Declared schemas of the shop's raw tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps plans stable,
lets Parquet prune columns and push filters, and fails loudly when an export
changes type. Every table is one Parquet file (or folder) named ``<table>.parquet``
below a root folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


SCHEMAS: dict[str, str] = {
    "shoppers": (
        "master_id STRING, order_channel STRING, last_order_channel STRING, "
        "first_order_date DATE, last_order_date DATE, last_order_date_online DATE, "
        "last_order_date_offline DATE, order_num_total_ever_online DOUBLE, "
        "order_num_total_ever_offline DOUBLE, customer_value_total_ever_offline DOUBLE, "
        "customer_value_total_ever_online DOUBLE, interested_in_categories_12 STRING, "
        "store_type STRING"
    ),
    "retail_lines": (
        "invoice STRING, stock_code STRING, description STRING, quantity BIGINT, "
        "invoice_date TIMESTAMP_NTZ, price DOUBLE, customer_id DOUBLE, country STRING"
    ),
    "movies": "movieId BIGINT, title STRING, genres STRING",
    "ratings": "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp TIMESTAMP_NTZ",
    "ad_arms": (
        "experiment_id BIGINT, bidding STRING, Impression DOUBLE, Click DOUBLE, "
        "Purchase DOUBLE, Earning DOUBLE"
    ),
    "reviews": (
        "reviewerID STRING, asin STRING, reviewerName STRING, helpful STRING, "
        "reviewText STRING, overall DOUBLE, summary STRING, unixReviewTime BIGINT, "
        "reviewTime STRING, day_diff BIGINT, helpful_yes BIGINT, total_vote BIGINT"
    ),
    "patients": (
        "patient_id BIGINT, Pregnancies BIGINT, Glucose DOUBLE, BloodPressure DOUBLE, "
        "SkinThickness DOUBLE, Insulin DOUBLE, BMI DOUBLE, DiabetesPedigreeFunction DOUBLE, "
        "Age BIGINT, Outcome INT"
    ),
    "players": (
        "player_id BIGINT, AtBat BIGINT, Hits BIGINT, HmRun BIGINT, Runs BIGINT, RBI BIGINT, "
        "Walks BIGINT, Years BIGINT, CAtBat BIGINT, CHits BIGINT, CHmRun BIGINT, CRuns BIGINT, "
        "CRBI BIGINT, CWalks BIGINT, League STRING, Division STRING, PutOuts BIGINT, "
        "Assists BIGINT, Errors BIGINT, Salary DOUBLE, NewLeague STRING"
    ),
    "subscribers": (
        "customerID STRING, gender STRING, SeniorCitizen INT, Partner STRING, "
        "Dependents STRING, tenure INT, PhoneService STRING, MultipleLines STRING, "
        "InternetService STRING, OnlineSecurity STRING, OnlineBackup STRING, "
        "DeviceProtection STRING, TechSupport STRING, StreamingTV STRING, "
        "StreamingMovies STRING, Contract STRING, PaperlessBilling STRING, "
        "PaymentMethod STRING, MonthlyCharges DOUBLE, TotalCharges STRING, Churn STRING"
    ),
    "store_sales": "date DATE, store BIGINT, item BIGINT, sales DOUBLE",
    "demand_horizon": "id BIGINT, date DATE, store BIGINT, item BIGINT",
    "wiki_texts": "id BIGINT, text STRING",
}


def schema_of(name: str) -> T.StructType:
    """The declared StructType of a raw table."""
    return T.DataType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
