"""Command line for the jobs that write their outputs.

    python -m quarry <job> <base_dir> <out_dir> [--master local[8]]

``base_dir`` holds the source tables as ``<name>.parquet``; each job replaces its
outputs under ``out_dir``. Streaming jobs take a delivery folder (or glob) instead of
``base_dir``.
"""

from __future__ import annotations

import argparse

from quarry.plans import ab_test, games, startups, tickets, venues
from quarry.session import build_session
from quarry.streaming.dedup import run_session_dedup
from quarry.streaming.rollups import run_ab_daily_monitor, run_ticket_daily_totals
from quarry.streaming.upsert import run_order_upsert

JOBS = {
    "ticket-orders-clean": tickets.run_ticket_orders_clean,
    "app-sessions-load": ab_test.run_app_sessions_load,
    "games-clean": games.run_games_cleaning,
    "venues-clean": venues.run_venue_cleaning,
    "company-round-split": startups.run_company_round_split,
    "ticket-daily-stream": run_ticket_daily_totals,
    "ab-daily-monitor-stream": run_ab_daily_monitor,
    "app-sessions-stream-dedup": run_session_dedup,
    "ticket-orders-upsert": run_order_upsert,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source", help="folder of <table>.parquet, or a delivery folder for streaming jobs")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session(master=None)
    JOBS[args.job](spark, args.source, args.out_dir).show(truncate=False)


if __name__ == "__main__":
    main()
