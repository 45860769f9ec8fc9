"""Jobs that extract data from source systems into landing folders."""
