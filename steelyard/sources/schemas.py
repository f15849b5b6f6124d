"""Declared schemas of the raw tables and of the stores the jobs maintain."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _B, _I = T.LongType(), T.StringType(), T.DateType(), T.BooleanType(), T.IntegerType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MATERIALS = _struct(
    ("material_id", _L), ("material_code", _S), ("material_name", _S), ("unit", _S),
    ("unit_cost", _dec(12, 2)), ("current_stock", _dec(12, 2)), ("reorder_level", _dec(12, 2)),
    ("category", _S), ("supplier", _S), ("location", _S), ("added_date", _D))

STOCK_MOVEMENTS = _struct(
    ("movement_id", _L), ("material_id", _L), ("movement_type", _S), ("quantity", _dec(12, 2)),
    ("movement_date", _D), ("project_id", _L), ("remarks", _S))

CUSTOMERS = _struct(
    ("customer_id", _L), ("customer_code", _S), ("name", _S), ("contact_person", _S),
    ("phone", _S), ("email", _S), ("address", _S), ("status", _S), ("created_at", _NTZ))

PROJECTS = _struct(
    ("project_id", _L), ("project_code", _S), ("project_name", _S), ("customer_name", _S),
    ("customer_id", _L), ("start_date", _D), ("end_date", _D), ("status", _S),
    ("budget", _dec(14, 2)), ("priority", _S), ("progress", _I), ("staff", _S))

TRANSACTIONS = _struct(
    ("transaction_id", _L), ("project_id", _L), ("customer_id", _L), ("customer_name", _S),
    ("txn_date", _D), ("amount", _dec(14, 2)), ("material_name", _S), ("quantity", _dec(12, 2)),
    ("unit_price", _dec(12, 2)), ("payment_status", _S), ("payment_method", _S))

EMPLOYEES = _struct(
    ("employee_id", _L), ("employee_code", _S), ("name", _S), ("role", _S),
    ("commission_rate", _dec(5, 2)), ("status", _S))

USERS = _struct(
    ("user_id", _L), ("username", _S), ("full_name", _S), ("email", _S), ("department", _S),
    ("role", _S), ("is_active", _B), ("failed_attempts", _I), ("locked_until", _TS),
    ("created_at", _NTZ))

AUDIT_LOGS = _struct(
    ("log_id", _L), ("username", _S), ("action", _S), ("details", _S), ("logged_at", _NTZ))

LOGIN_ATTEMPTS = _struct(
    ("attempt_id", _L), ("attempted_at", _TS), ("client_ip", _S), ("username", _S),
    ("password_ok", _B))

API_REQUESTS = _struct(
    ("request_id", _L), ("received_at", _TS), ("client_ip", _S), ("username", _S),
    ("method", _S), ("path", _S), ("body", _S))

# Stores written by the forecasting jobs.
MONTHLY_DEMAND = _struct(
    ("id", _L), ("material_id", _L), ("period_month", _D), ("demand_qty", _dec(12, 2)),
    ("transaction_volume", _L), ("inventory_balance", _dec(12, 2)),
    ("inventory_value", _dec(14, 2)), ("active_projects", _L))

MONTHLY_TOTALS = _struct(
    ("material_id", _L), ("period_month", _D), ("issued", _dec(22, 2)), ("received", _dec(22, 2)),
    ("last_movement_id", _L))

FORECAST_RESULTS = _struct(
    ("forecast_id", _L), ("material_id", _L), ("forecast_month", _D),
    ("predicted_demand", _dec(12, 2)), ("model_name", _S), ("generated_at", _NTZ))

MODEL_METRICS = _struct(
    ("metric_id", _L), ("model_name", _S), ("mae", _dec(14, 6)), ("rmse", _dec(14, 6)),
    ("mape", _dec(14, 6)), ("r2", _dec(14, 6)), ("train_rows", _L), ("test_rows", _L),
    ("features_used", _S), ("evaluated_at", _NTZ))

AUDIT_EVENTS = _struct(
    ("request_id", _L), ("username", _S), ("action", _S), ("details", _S), ("logged_at", _TS))

# Raw tables: schema and whether repeated rows (exact copies sharing the key)
# may occur, in which case readers keep one row per key.
RAW_TABLES: dict[str, tuple[T.StructType, bool]] = {
    "materials": (MATERIALS, False),
    "stock_movements": (STOCK_MOVEMENTS, True),
    "customers": (CUSTOMERS, False),
    "projects": (PROJECTS, False),
    "transactions": (TRANSACTIONS, False),
    "employees": (EMPLOYEES, False),
    "users": (USERS, False),
    "audit_logs": (AUDIT_LOGS, False),
    "login_attempts": (LOGIN_ATTEMPTS, True),
    "api_requests": (API_REQUESTS, True),
}

# Maximum string lengths of the stored columns, used by the constraint checks.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "materials": {"material_code": 40, "material_name": 150, "unit": 20, "category": 40,
                  "supplier": 80, "location": 60},
    "stock_movements": {"movement_type": 10},
    "customers": {"customer_code": 40, "name": 150, "contact_person": 120, "phone": 40,
                  "email": 120, "address": 200, "status": 20},
    "projects": {"project_code": 40, "project_name": 150, "customer_name": 150, "status": 30,
                 "priority": 20, "staff": 40},
    "transactions": {"customer_name": 150, "material_name": 150, "payment_status": 20,
                     "payment_method": 40},
    "employees": {"employee_code": 20, "name": 120, "role": 80, "status": 20},
    "users": {"username": 60, "full_name": 120, "email": 150, "department": 80, "role": 30},
    "audit_logs": {"username": 80, "action": 120},
}

# Columns declared NOT NULL.
NOT_NULL: dict[str, list[str]] = {
    "materials": ["material_id", "material_code", "material_name", "unit", "unit_cost",
                  "current_stock", "reorder_level"],
    "stock_movements": ["movement_id", "material_id", "movement_type", "quantity",
                        "movement_date"],
    "customers": ["customer_id", "customer_code", "name"],
    "projects": ["project_id", "project_name", "start_date"],
    "transactions": ["transaction_id", "txn_date"],
    "employees": ["employee_id", "employee_code", "name"],
    "users": ["user_id", "username", "role", "is_active", "failed_attempts"],
    "audit_logs": ["log_id", "action"],
}

# The four account roles.
ROLES = ["System Administrator", "Inventory Personnel", "Operations Personnel",
         "Management/Owner"]
