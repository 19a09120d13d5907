SELECT * FROM @logs_of(raw_revisions, raw_surveys, =)
