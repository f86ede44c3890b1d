"""What jobs need from the running application: a session, shared scratch space and side-by-side jobs."""
