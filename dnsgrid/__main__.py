"""Run one job from the command line.

    python -m dnsgrid <job> <data_dir> [key=value ...] [--show N] [--save PATH]

``job`` is a function of ``dnsgrid.plans.warehouse``, ``reports``,
``streams``, ``monitoring`` or ``nightly`` (for example ``top_clients``); key=value
pairs become keyword arguments (integers are converted).  ``--show`` prints
the first N result rows, ``--save`` writes the result as parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dnsgrid.plans import monitoring, nightly, reports, streams, warehouse
from dnsgrid.session import build_session

_MODULES = (warehouse, reports, streams, monitoring, nightly)


def jobs() -> dict:
    """Runnable jobs by name: public functions taking (spark, data_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dnsgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("params", nargs="*", help="key=value keyword arguments")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--save")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = build_session(f"dnsgrid-{args.job}", master=args.master)
    result = jobs()[args.job](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
