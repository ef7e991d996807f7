"""The four reports, their case-folded variants and their building blocks.

Money is summed in exact decimals (``decimal(18,2)`` sums to
``decimal(28,2)``); means are ``double(sum) / count(non-null values)``. Both
facts are aggregated *before* they are joined to customers, so accounts never
multiply transactions and each join is many-to-one on ``customer_id``. The
per-customer rollups grow with the number of customers, so no join here is
forced to broadcast; adaptive execution picks broadcast or sort-merge from
the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import fold_lower, fold_upper


def mean(total: Column, n: Column) -> Column:
    """Exact total over a count, as a double; NULL when the count is zero."""
    return F.try_divide(total.cast("double"), n)


def _balance_measures() -> list[Column]:
    return [
        F.count("account_id").alias("total_accounts"),
        F.sum("balance").alias("total_balance"),
        mean(F.sum("balance"), F.count("balance")).alias("avg_balance"),
        F.max("balance").alias("max_balance"),
        F.min("balance").alias("min_balance"),
    ]


def _amount_measures(count_name: str, total_name: str, avg_name: str) -> list[Column]:
    return [
        F.count("transaction_id").alias(count_name),
        F.sum("amount").alias(total_name),
        mean(F.sum("amount"), F.count("amount")).alias(avg_name),
    ]


def account_balance_summary(accounts: DataFrame) -> DataFrame:
    """Accounts and balance statistics per (account_type, account_status), type as sent."""
    return accounts.groupBy("account_type", "account_status").agg(*_balance_measures())


def account_balance_summary_folded(accounts: DataFrame) -> DataFrame:
    """As ``account_balance_summary``, with the type trimmed and upper-cased."""
    return (
        accounts.withColumn("account_type", fold_upper("account_type"))
        .groupBy("account_type", "account_status")
        .agg(*_balance_measures())
    )


def _type_measures() -> list[Column]:
    return [
        *_amount_measures("total_transactions", "total_amount", "avg_amount"),
        F.max("amount").alias("max_amount"),
    ]


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Valid transactions and amount statistics per transaction type, case-sensitive."""
    return transactions.groupBy("transaction_type").agg(*_type_measures())


def transaction_type_summary_folded(transactions: DataFrame) -> DataFrame:
    """As ``transaction_type_summary``, with the type trimmed and lower-cased."""
    return (
        transactions.withColumn("transaction_type", fold_lower("transaction_type"))
        .groupBy("transaction_type")
        .agg(*_type_measures())
    )


def account_rollup_by_customer(accounts: DataFrame) -> DataFrame:
    """Per customer: account count, total and mean balance."""
    return accounts.groupBy("customer_id").agg(
        F.count("account_id").alias("total_accounts"),
        F.sum("balance").alias("total_balance"),
        mean(F.sum("balance"), F.count("balance")).alias("avg_balance"),
    )


def transaction_rollup_by_customer(transactions: DataFrame, with_max: bool = True) -> DataFrame:
    """Per customer: transaction count, total, mean and (optionally) largest amount."""
    measures = _amount_measures(
        "total_transactions", "total_transaction_amount", "avg_transaction_amount"
    )
    if with_max:
        measures.append(F.max("amount").alias("max_transaction_amount"))
    return transactions.groupBy("customer_id").agg(*measures)


CUSTOMER_IDENTITY = ["customer_id", "first_name", "last_name", "email", "full_name"]


def customer_transaction_summary(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Activity per customer id seen in valid transactions, with name and email when known.

    Every rollup row is kept; an unknown or NULL id gets NULL identity (a NULL
    key never matches in an equi-join).
    """
    rollup = transaction_rollup_by_customer(transactions)
    identity = customers.select(*CUSTOMER_IDENTITY)
    return rollup.join(identity, "customer_id", "left")


def customer_account_360(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Every current customer with account and transaction totals.

    Customers without facts keep NULL measures (no zero fill); facts of unknown
    customers drop out.
    """
    acc = account_rollup_by_customer(accounts)
    txn = transaction_rollup_by_customer(transactions, with_max=False)
    return customers.join(acc, "customer_id", "left").join(txn, "customer_id", "left")
