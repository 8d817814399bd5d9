"""Write small delivery folders by hand, in the upstream file formats."""

from __future__ import annotations

import json
import os


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def json_lines(path: str, rows: list[dict]) -> None:
    write_text(path, "".join(json.dumps(r, ensure_ascii=False) + "\n" for r in rows))


def json_array(path: str, rows: list[dict]) -> None:
    write_text(path, json.dumps(rows, ensure_ascii=False, indent=2))


def delivery(root: str, date: str, *, circuits: str, races: str, constructors: list[dict],
             drivers: list[dict], results: list[dict], pit_stops: list[dict] | None = None,
             lap_files: list[str] | None = None, qualifying: list[dict] | None = None,
             skip: tuple[str, ...] = ()) -> None:
    base = f"{root}/{date}"
    if "circuits" not in skip:
        write_text(f"{base}/circuits.csv", circuits)
    if "races" not in skip:
        write_text(f"{base}/races.csv", races)
    if "constructors" not in skip:
        json_lines(f"{base}/constructors.json", constructors)
    if "drivers" not in skip:
        json_lines(f"{base}/drivers.json", drivers)
    if "results" not in skip:
        json_lines(f"{base}/results.json", results)
    if "pit_stops" not in skip:
        json_array(f"{base}/pit_stops.json", pit_stops or [])
    if "lap_times" not in skip:
        for i, text in enumerate(lap_files or [""]):
            write_text(f"{base}/lap_times/lap_times_split_{i + 1}.csv", text)
    if "qualifying" not in skip:
        json_array(f"{base}/qualifying/qualifying_split_1.json", qualifying or [])
