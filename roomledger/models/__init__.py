"""The core models: staging, the calendar, the room dimension and the three marts."""
