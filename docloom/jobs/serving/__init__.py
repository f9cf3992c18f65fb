"""Jobs that build and publish the serving documents."""
