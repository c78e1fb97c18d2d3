"""Schema-qualified names of the derived tables in a warehouse."""

CALENDAR = "staging.dim_date"
FACTS = "marts.fd_tenancies"
MONTHLY = "marts.fm_occupancy_rate"
OVERALL = "marts.fsum_occupancy_rate"
OVERLAPS = "marts.qc_overlapping_tenancies"
QUARANTINE = "raw.quarantine"
ROOM_HISTORY = "marts.room_version_history"
ROOM_LEASES = "marts.active_rooms"
ROOM_PICK_LIST = "marts.room_pick_list"
STAYS = "staging.stays"
