SELECT * FROM @revisions
