"""Release workflow: readiness snapshots, the release gate, deployment auditing and post-deploy table checks."""
