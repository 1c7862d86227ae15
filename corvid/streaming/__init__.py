"""Structured Streaming jobs."""

from corvid.streaming.retail import (
    account_updates,
    best_days_updates,
    daily_sales_updates,
    latest_accounts,
    latest_result,
    read_sales_stream,
    read_updates,
    run_until_caught_up,
    run_updates_until_caught_up,
)

__all__ = [
    "account_updates",
    "best_days_updates",
    "daily_sales_updates",
    "latest_accounts",
    "latest_result",
    "read_sales_stream",
    "read_updates",
    "run_until_caught_up",
    "run_updates_until_caught_up",
]
