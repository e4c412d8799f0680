from martflow.cli import main

raise SystemExit(main())
