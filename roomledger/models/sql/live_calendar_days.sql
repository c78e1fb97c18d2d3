SELECT date FROM {calendar_days staged_properties=undeleted_properties}
