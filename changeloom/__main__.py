from changeloom.cli import main

raise SystemExit(main())
