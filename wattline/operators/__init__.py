"""DataFrame -> DataFrame operators. None triggers an action; jobs in
``wattline.plans`` decide when data is computed and stored."""
