"""Row-by-row replays of live feeds, against which the streams are tested."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict


def _time(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def window_firings(rows, size=5, wait=2, lateness=5):
    """(id, window_start, firing, readings, vc_sum, late_offset) for rows in order of arrival."""
    clock, windows, given = None, defaultdict(lambda: {"n": 0, "sum": None, "fired": 0, "done": False}), []

    def fire(key, late=None):
        w = windows[key]
        given.append((key[0], _time(key[1] - size), w["fired"], w["n"], w["sum"], late))
        w["fired"] += 1
        w["done"] = True

    for r in rows:
        end = r.ts - r.ts % size + size
        if clock is None or clock < end + lateness:
            w = windows[r.id, end]
            w["n"] += 1
            if r.vc is not None:
                w["sum"] = (w["sum"] or 0) + r.vc
            if clock is not None and clock >= end + wait:
                fire((r.id, end), r.offset)
        clock = r.ts if clock is None else max(clock, r.ts)
        for key in [k for k, w in windows.items() if not w["done"] and clock >= k[1] + wait]:
            fire(key)
    for key in [k for k, w in windows.items() if not w["done"]]:
        fire(key)
    return given


def url_revisions(rows, size=600, slide=5, wait=2, lateness=62, top=5):
    """(window_end, revision, rank, url, hits) for (url, ts) in order of arrival."""
    clock, windows, given = None, {}, []

    def show(end):
        w = windows[end]
        best = sorted(w["hits"].items(), key=lambda p: (-p[1], p[0]))[:top]
        if best != w["shown"]:
            w["shown"], w["revision"] = best, w["revision"] + 1
            given.extend((_time(end), w["revision"], i, *p) for i, p in enumerate(best, 1))

    waiting = set()
    for url, ts in rows:
        first = ts - ts % slide + slide
        for end in range(first, first + size, slide):
            if clock is None or clock < end + lateness:
                w = windows.setdefault(end, {"hits": Counter(), "shown": [], "revision": -1})
                w["hits"][url] += 1
                if clock is not None and clock >= end + wait:
                    show(end)
                else:
                    waiting.add(end)
        clock = ts if clock is None else max(clock, ts)
        for end in [e for e in waiting if clock >= e + wait]:
            show(end)
            waiting.remove(end)
    for end in waiting:
        show(end)
    return given
