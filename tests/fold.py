"""A plain sequential fold of a change log, used as the brute-force check of the replay."""

from __future__ import annotations

import pandas as pd


def fold_log(changes: pd.DataFrame, closed_ids: set, seeds: dict | None = None) -> pd.DataFrame:
    """Apply changes task by task in (changed_at, change_id) order, one at a time."""
    ch = changes.sort_values(["loaded_at", "change_id"]).copy()
    rest = [c for c in ch.columns if c not in ("change_id", "loaded_at")]
    ch = (ch.sort_values(["change_id", "loaded_at"] + rest, na_position="first")
          .drop_duplicates("change_id", keep="first"))
    ch = ch.sort_values(["task_id", "changed_at", "change_id"])
    out = []
    seeds = seeds or {}
    for task_id, group in ch.groupby("task_id", sort=False):
        state = dict(seeds.get(task_id, {"stage_id": None, "project_id": None, "active": True,
                                         "create_time": None, "done_date": None}))
        for r in group.itertuples(index=False):
            before = state["done_date"]
            prev_stage = state["stage_id"]
            closed = bool(r.sets_stage) and _present(r.stage_id) and int(r.stage_id) in closed_ids
            if r.op == "create":
                state = {
                    "stage_id": r.stage_id if r.sets_stage else None,
                    "project_id": r.project_id if r.sets_project else None,
                    "active": r.active if r.sets_active else True,
                    "create_time": r.changed_at,
                    "done_date": r.done_date if r.sets_done_date else (r.changed_at if closed else None),
                }
            else:
                if r.sets_stage:
                    state["stage_id"] = r.stage_id
                if r.sets_project:
                    state["project_id"] = r.project_id
                if r.sets_active:
                    state["active"] = r.active
                done = r.done_date if r.sets_done_date else state["done_date"]
                if r.sets_stage:
                    done = (done if _present(done) else r.changed_at) if closed else None
                state["done_date"] = done
            out.append({"task_id": task_id, "change_id": r.change_id, "changed_at": r.changed_at,
                        "op": r.op, "sets_stage": r.sets_stage, **state,
                        "prev_done_date": before, "prev_stage_id": prev_stage})
    return pd.DataFrame(out)


def _present(v) -> bool:
    return v is not None and not (isinstance(v, float) and pd.isna(v)) and not pd.isna(v)
