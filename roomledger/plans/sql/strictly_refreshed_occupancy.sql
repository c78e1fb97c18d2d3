SELECT * FROM {refreshed_live_occupancy sound_exports=strictly_sound_exports}
