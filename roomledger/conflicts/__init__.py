"""Double-booking resolution: group conflicts, select the stays to keep, and relocate displaced stays."""
