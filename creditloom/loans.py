"""Loan application schemas, column groups and categorical encodings shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "loan_id"
STATUS = "loan_status"
APPROVED, REJECTED = "Y", "N"

# Applications with a decision form the "train" dataset; pending applications form the "test" dataset.
TRAIN, TEST = "train", "test"

APPLICATION_SCHEMA = StructType(
    [
        StructField(KEY, StringType()),
        StructField("gender", StringType()),
        StructField("married", StringType()),
        StructField("dependents", StringType()),
        StructField("education", StringType()),
        StructField("self_employed", StringType()),
        StructField("applicant_income", LongType()),
        StructField("coapplicant_income", DoubleType()),
        StructField("loan_amount", DoubleType()),
        StructField("loan_amount_term", DoubleType()),
        StructField("credit_history", DoubleType()),
        StructField("property_area", StringType()),
        StructField(STATUS, StringType()),
    ]
)
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("branch_id", LongType()),
        *APPLICATION_SCHEMA.fields,
    ]
)
SCORE_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField(KEY, StringType()),
        StructField("true_label", IntegerType()),
        StructField("score", DoubleType()),
    ]
)

PREDICTORS = tuple(
    name for name in APPLICATION_SCHEMA.names if name not in (KEY, STATUS)
)
TEXT_PREDICTORS = tuple(
    name for name in PREDICTORS if APPLICATION_SCHEMA[name].dataType == StringType()
)
NUMERIC_PREDICTORS = tuple(name for name in PREDICTORS if name not in TEXT_PREDICTORS)
AMOUNT_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
)

# Binary predictors: column -> (value encoded as 1, value encoded as 0).
BINARY_CODES = {
    "gender": ("Male", "Female"),
    "married": ("Yes", "No"),
    "education": ("Graduate", "Not Graduate"),
    "self_employed": ("Yes", "No"),
}

# One-hot encoding of multi-level predictors: feature name -> (source column, level).
INDICATORS = {
    "property_area_rural": ("property_area", "Rural"),
    "property_area_semiurban": ("property_area", "Semiurban"),
    "property_area_urban": ("property_area", "Urban"),
    "dependents_0": ("dependents", "0"),
    "dependents_1": ("dependents", "1"),
    "dependents_2": ("dependents", "2"),
    "dependents_3plus": ("dependents", "3+"),
}
MULTI_LEVEL_COLUMNS = ("property_area", "dependents")

DERIVED_COLUMNS = ("total_income", "emi", "balance_income")
MEASURE_COLUMNS = (*NUMERIC_PREDICTORS, *DERIVED_COLUMNS)

# Right-skewed columns, which are log-transformed for the models.
LOG_TRANSFORM_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    *DERIVED_COLUMNS,
)

CLEAN_FEATURES = (*BINARY_CODES, *NUMERIC_PREDICTORS, *INDICATORS)
FEATURES = (*CLEAN_FEATURES, *DERIVED_COLUMNS)
