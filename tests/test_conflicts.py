"""Test double-booking resolution and relocation against a per-night brute-force reference."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from roomledger.conflicts.queries import (
    conflict_groups,
    relocate_displaced_stays,
    resolve_double_bookings,
)
from roomledger.definitions import render_definition
from tests.comparing import connect, collect_rows
from tests.estates import make_tenancy


def room_nights(room_id, check_in, check_out):
    return {
        (room_id, check_in + timedelta(offset))
        for offset in range((check_out - check_in).days)
    }


def resolve_by_brute_force(data_dir):
    """Return the displaced stays with their blocking tenancy IDs, and the room nights occupied by accepted stays."""
    ranked_stays = connect(data_dir).sql(f"""
        SELECT id, room_id, check_in_date, check_out_date FROM ({render_definition("stays")}) WHERE room_id IS NOT NULL
        GROUP BY 1, 2, 3, 4 ORDER BY min(updated_at) NULLS LAST, 1, 3, 4""")
    occupant_by_night, displaced = {}, []
    for rank, (tenancy_id, *booking) in enumerate(ranked_stays.fetchall()):
        if blockers := [
            occupant_by_night[night]
            for night in room_nights(*booking)
            if night in occupant_by_night
        ]:
            displaced.append((tenancy_id, *booking, min(blockers)[1]))
        else:
            occupant_by_night |= dict.fromkeys(
                room_nights(*booking), (rank, tenancy_id)
            )
    return sorted(displaced), set(occupant_by_night)


def assert_valid_relocation(relocations, data_dir):
    displaced, occupied_nights = resolve_by_brute_force(data_dir)
    conn = connect(data_dir)
    vacant_nights = (
        set(
            conn.sql(
                f"SELECT room_id, date FROM ({render_definition('available_days')})"
            ).fetchall()
        )
        - occupied_nights
    )
    candidate_rooms = defaultdict(set)
    same_property_pairs = conn.sql(
        "SELECT a._id, b._id FROM raw_rooms a JOIN raw_rooms b USING (property_id)"
    )
    for room_id, candidate in same_property_pairs.fetchall():
        candidate_rooms[room_id] |= {candidate} - {room_id}

    assert sorted(relocation[:4] for relocation in relocations) == [
        stay[:4] for stay in displaced
    ]
    for _, old_room, check_in, check_out, new_room in relocations:
        if new_room is not None:
            assert new_room in candidate_rooms[old_room]
            assert room_nights(new_room, check_in, check_out) <= vacant_nights
            vacant_nights -= room_nights(new_room, check_in, check_out)
    for _, old_room, check_in, check_out, new_room in relocations:
        if new_room is None:
            assert not any(
                room_nights(candidate, check_in, check_out) <= vacant_nights
                for candidate in candidate_rooms[old_room]
            )


def test_displaced_stay_does_not_block_other_stays(spark, tables):
    data_dir = tables(
        raw_tenancies=[
            make_tenancy(
                "t1", "r1", "2025-03-01", "2025-03-05", updated_at="2025-01-01"
            ),
            make_tenancy(
                "t2", "r1", "2025-03-04", "2025-03-09", updated_at="2025-01-02"
            ),
            make_tenancy("t3", "r1", "2025-03-08", "2025-03-12", updated_at=None),
            make_tenancy("t4", "r1", "2025-03-12", "2025-03-14"),
        ]
    )
    assert collect_rows(
        resolve_double_bookings(spark, data_dir), "tenancy_id", "blocked_by"
    ) == [("t2", "t1")]
    assert collect_rows(conflict_groups(spark, data_dir)) == [
        ("r1", "2025-03-01", "2025-03-12", 3, "t1")
    ]
